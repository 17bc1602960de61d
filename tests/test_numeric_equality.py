from leafline.operators.packs import numeric_equality_filter


def test_numbers_are_compared_without_rounding(spark, data_dir, tmp_path):
    specs = spark.read.parquet(f"{data_dir}/sf0.001/rule_specs.parquet")
    specs.write.parquet(f"{tmp_path}/rule_specs.parquet")
    same = ["3", "3.0", "+3.00", "03", "3e0", "30e-1", "0.3e1", "300.0E-2"]
    other = ["", "3.0000000000000000001", "2.9999999999999999999", "300000000000000000001e-20", "-3", "30", "0.3", "3 ", "x", "NaN", "3."]
    rows = [(str(k), "_" * 19 + text, "20260301", "risk_score") for k, text in enumerate(same + other)]
    spark.createDataFrame(rows, "id string, features_str string, dt string, model string").write.parquet(f"{tmp_path}/feature_packs.parquet")
    assert sorted(r.house_level for r in numeric_equality_filter(spark, str(tmp_path)).collect()) == sorted(same)
