from churnscope.operators.train import typed_preprocessor


def test_typed_preprocessing_of_unseen_rows(spark):
    schema = "x double, y double, kind string"
    train = spark.createDataFrame([(1.0, 0.0, "a"), (2.0, 5.0, "b"), (3.0, 10.0, "a"), (None, None, None)], schema)
    new = spark.createDataFrame([(None, 5.0, "never seen"), (3.0, 5.0, None)], schema)
    rows = typed_preprocessor(["x", "y"], ["kind"], degree=2).fit(train).transform(new).collect()
    levels = [c for c in rows[0].asDict() if c.startswith("kind_")]
    assert len(levels) == 2
    assert sorted(sum(r[c] for c in levels) for r in rows) == [0, 1]
    assert all(v is not None for r in rows for v in r)
    assert sorted(r["x"] for r in rows) == [0.0, 2.0]  # filled with the mean, 2, half the values lie within 0.5
