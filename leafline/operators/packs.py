"""Reports over the packed feature table: delivery, duplicates, lateness, quality.

All of them are single-scan aggregations that Spark combines map-side before
shuffling, so a placeholder id holding a large share of rows costs one partial
row per task instead of one huge group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.functions.conditions import case_on, condition
from leafline.functions.packing import holds_delimiter, is_decimal, pack, split_packed, unpack
from leafline.functions.vectors import with_dense_vector, with_sparse_vector
from leafline.operators.quality import PackLayout, layout_of, quarantine_rows, with_quarantine_reason
from leafline.operators.rows import keep_rows
from leafline.operators.routing import field_types
from leafline.plans.catalog import current_specs, load_catalog, load_spec
from leafline.workspace import fresh_dir
from leafline.sources.tables import packs_of_model, read_table, scan_partition

RISK_SPEC = "risk_score_v7"
INCOME_SPEC = "income_level_v1"
AGE_FIELDS = ("jr_age", "xinan_age", "jl_age", "umc_age", "yc_age")
AGE_VALUES = tuple(str(i) for i in range(9))
MARITAL_VALUES = ("married", "single", "divorced", "widowed")


def packs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed feature table under ``base_dir``."""
    return read_table(spark, base_dir, "feature_packs")


def current_layouts(spark: SparkSession, base_dir: str) -> dict[str, PackLayout]:
    """Packed layout of every model, from the spec each model currently runs."""
    catalog = load_catalog(read_table(spark, base_dir, "model_catalog"))
    specs, _ = current_specs(read_table(spark, base_dir, "rule_specs"), catalog)
    return {model: layout_of(spec, catalog) for model, spec in specs.items()}


def partition_scan(spark: SparkSession, base_dir: str, dt: str = "20260305", model: str = "marital_status") -> DataFrame:
    """``id, features_str`` of one day and model partition, rows unchanged."""
    return scan_partition(packs(spark, base_dir), dt, model)


def latest_pack_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of each (id, dt, model); ties keep the smallest text, null last."""
    order = F.struct(-F.unix_micros("ingest_ts"), F.col("features_str").isNull(), F.col("features_str"))
    return (
        packs(spark, base_dir)
        .groupBy("id", "dt", "model")
        .agg(F.min_by("features_str", order).alias("features_str"), F.max("ingest_ts").alias("ingest_ts"))
    )


def pack_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, dt, model) keys delivered more than once, and how their deliveries differ."""
    return (
        packs(spark, base_dir)
        .groupBy("id", "dt", "model")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(F.sha2("features_str", 256))).alias("distinct_features"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .where(F.col("rows") >= 2)
    )


def hot_id_report(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Ids holding more than ``threshold`` of their (dt, model) partition's rows.

    Per-id counts are combined map-side; partition totals are summed from
    those counts and broadcast: one row per (dt, model), however many ids there are.
    """
    p = packs(spark, base_dir)
    per_id = p.groupBy("dt", "model", "id").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_id.groupBy("dt", "model").agg(F.sum("rows").alias("_total"))
    return (
        per_id.join(F.broadcast(totals), ["dt", "model"])
        .where(F.col("rows") > F.col("_total") * threshold)
        .select("dt", "model", "id", "rows", (F.col("rows") / F.col("_total")).alias("share"))
    )


def day_start_utc(dt: F.Column) -> F.Column:
    """00:00 UTC of a ``yyyyMMdd`` day, whatever the session time zone."""
    return F.make_timestamp(
        F.substring(dt, 1, 4).cast("int"),
        F.substring(dt, 5, 2).cast("int"),
        F.substring(dt, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def is_late(dt_col: str = "dt", ts_col: str = "ingest_ts", days: int = 2) -> F.Column:
    """A row is late when it lands at or after 00:00 UTC ``days`` days after its day."""
    return F.col(ts_col) >= day_start_utc(F.col(dt_col)) + F.expr(f"INTERVAL {days} DAYS")


def late_partition_rerun_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dt, model) partitions that received late rows and must be labelled again."""
    return (
        packs(spark, base_dir)
        .groupBy("dt", "model")
        .agg(
            F.sum(F.when(is_late(), 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.count(F.lit(1)).alias("rows"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .where(F.col("late_rows") > 0)
    )


def pack_field_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each field is filled per model, over rows that unpack cleanly."""
    layouts = current_layouts(spark, base_dir)
    p = packs(spark, base_dir).where(F.col("model").isin(list(layouts)))
    parts = split_packed("features_str")
    expected = case_on(F.col("model"), {m: F.lit(len(lay.fields)) for m, lay in layouts.items()})
    width = max(len(lay.fields) for lay in layouts.values())
    clean = p.where(F.col("features_str").isNotNull() & (F.size(parts) == expected))
    sums = clean.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.when(F.get(parts, i) != "", 1).otherwise(0)).alias(f"_f{i}") for i in range(width)],
    )
    names = spark.createDataFrame(
        [(m, f, i + 1) for m, lay in layouts.items() for i, f in enumerate(lay.fields)],
        "model string, field string, position int",
    )
    filled = case_on(F.col("position"), {i + 1: F.col(f"_f{i}") for i in range(width)})
    return names.join(sums, "model").select(
        "model",
        "field",
        "position",
        "rows",
        filled.cast("bigint").alias("filled_rows"),
        (filled / F.col("rows")).alias("fill_rate"),
    )


def dirty_source_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-canonical source values (padded, suffixed, re-cased, ...) per model and field."""
    p = packs(spark, base_dir)
    age_spec = load_spec(read_table(spark, base_dir, "rule_specs"), "age_group_v3")
    marital_spec = load_spec(read_table(spark, base_dir, "rule_specs"), "marital_status_v2")
    age = unpack(packs_of_model(p, "age_group"), age_spec.fields, keep=("model",))
    marital = unpack(packs_of_model(p, "marital_status"), marital_spec.fields, keep=("model",))
    age_long = age.unpivot(["model"], list(AGE_FIELDS), "field", "value").where(
        F.col("value").isNotNull() & ~F.col("value").isin(*AGE_VALUES)
    )
    marital_long = marital.unpivot(["model"], list(marital_spec.fields), "field", "value").where(
        F.col("value").isNotNull() & ~F.col("value").isin(*MARITAL_VALUES)
    )
    return age_long.unionByName(marital_long).groupBy("model", "field", "value").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_ids(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct ids per (dt, model) from HyperLogLog++ sketches merged map-side."""
    return (
        packs(spark, base_dir)
        .groupBy("dt", "model")
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("ids_estimate"))
    )


def pack_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every bad packed row with the first check it fails to a new quarantine table, and read it."""
    path = fresh_dir(spark, "pack-quarantine")
    quarantine_rows(packs(spark, base_dir), current_layouts(spark, base_dir)).write.partitionBy("dt", "model").parquet(path)
    rows = spark.read.schema("id string, features_str string, reason string, dt string, model string").parquet(path)
    return rows.select("id", "dt", "model", "features_str", "reason")


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows per (dt, model, reason), with their share of the partition.

    One scan: every row is counted under its reason (null for good rows), and
    the partition totals are summed from those few counts.
    """
    checked = with_quarantine_reason(packs(spark, base_dir), current_layouts(spark, base_dir))
    counts = checked.groupBy("dt", "model", "reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("dt", "model"))
    shares = counts.select("dt", "model", "reason", "rows", (F.col("rows") / total).alias("share"))
    return shares.where(F.col("reason").isNotNull())


def decode_pack_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age pack vectors checked and expanded to dense arrays (null when unreadable)."""
    age_spec = load_spec(read_table(spark, base_dir, "rule_specs"), "age_group_v3")
    rows = unpack(packs_of_model(packs(spark, base_dir), "age_group"), age_spec.fields, keep=("id", "dt"))
    rows = rows.where(F.col("vector").isNotNull()).select("id", "dt", "vector")
    return with_sparse_vector(rows, "vector").select("id", "dt", "vector_ok", "dense")


def decode_spend_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income spend vectors parsed as exactly 12 numbers, flagged when malformed."""
    layout = current_layouts(spark, base_dir)["income_level"]
    field, length = layout.dense_vectors[0]
    rows = unpack(packs_of_model(packs(spark, base_dir), "income_level"), layout.fields, keep=("id", "dt"))
    rows = rows.where(F.col(field).isNotNull()).select("id", "dt", field)
    return with_dense_vector(rows, field, length).select("id", "dt", "vector_ok", "dense")


def spend_category_index(spark: SparkSession, base_dir: str, max_categories: int = 10) -> DataFrame:
    """Category indexes for spend-vector slots with at most ``max_categories`` values.

    0.0 takes index 0 when present; other values follow in ascending order.
    """
    dense = decode_spend_vectors(spark, base_dir).where("vector_ok").select("dense")
    pairs = dense.select(F.posexplode("dense").alias("slot", "value")).distinct()
    small = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_categories)
    # One row per vector slot at most: broadcast it, so the distinct pairs of a
    # slot with many values are never gathered on one task by a join on slot.
    cat = pairs.join(F.broadcast(small), "slot")
    w = Window.partitionBy("slot")
    has_zero = F.max(F.when(F.col("value") == 0.0, 1).otherwise(0)).over(w)
    nonzero_rank = F.sum(F.when((F.col("value") != 0.0), 1).otherwise(0)).over(
        w.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    index = F.when(F.col("value") == 0.0, F.lit(0)).otherwise(nonzero_rank - 1 + has_zero)
    return cat.select(F.col("slot").cast("int").alias("slot"), "value", index.cast("int").alias("category_index"))


def risk_unpacked(spark: SparkSession, base_dir: str, dt: str | None = None) -> DataFrame:
    """Risk packs of one day, or of all, as 20 double columns; rows with a non-numeric part are left out."""
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), RISK_SPEC)
    packed = packs_of_model(packs(spark, base_dir), "risk_score")
    rows = unpack(packed if dt is None else packed.where(F.col("dt") == dt), spec.fields, keep=("id", "dt"))
    ok = F.lit(True)
    for f in spec.fields:
        ok = ok & (F.col(f).isNull() | is_decimal(F.col(f)))
    typed = rows.select("id", "dt", *[F.col(f).try_cast("double").alias(f) for f in spec.fields], ok.alias("_ok"))
    return keep_rows(typed, F.col("_ok"), ["id", "dt", *spec.fields])


def numeric_equality_filter(spark: SparkSession, base_dir: str, value: float = 3.0) -> DataFrame:
    """Risk rows whose house_level equals ``value`` by number, whatever its text form."""
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), RISK_SPEC)
    parts = split_packed("features_str")
    level = F.get(parts, spec.fields.index("house_level"))
    rows = packs_of_model(packs(spark, base_dir), "risk_score").where(F.size(parts) == len(spec.fields))
    # Casts round, so the digits have to be the same too, apart from zeros at either end.
    digits = F.regexp_replace(F.regexp_replace(level, "[eE].*|[^0-9]", ""), "^0+|0+$", "")
    wanted = "".join(map(str, Decimal(repr(value)).as_tuple().digits)).strip("0")
    same = F.when(is_decimal(level), (level.try_cast("double") == F.lit(float(value))) & (digits == wanted))
    return rows.where(F.coalesce(same, F.lit(False))).select(
        "id", "dt", level.alias("house_level")
    )


ROUTE_EXPRESSION = "pay_fail_cnt_3m > 0.05 && dpd_days_this_month >= 2"


def expression_route(spark: SparkSession, base_dir: str, expression: str = ROUTE_EXPRESSION) -> DataFrame:
    """Risk rows where a spec-style expression holds; comparisons with null are false."""
    rows = risk_unpacked(spark, base_dir)
    return rows.where(condition(expression, field_types(rows))).select("id", "dt")


def pack_age_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the wide age source table into ``id, features_str`` as jobs read it.

    Rows with a value holding ``_`` could not be unpacked again and are left out.
    """
    fields = list(AGE_FIELDS) + ["vector"]
    src = read_table(spark, base_dir, "age_sources")
    return src.where(~holds_delimiter(fields)).select(
        F.col("userid").cast("string").alias("id"), pack(fields).alias("features_str")
    )


# Reference SQL (DuckDB, tables as views).
PARTITION_SCAN_SQL = """
SELECT id, features_str FROM feature_packs WHERE dt = '20260305' AND model = 'marital_status'
"""

PACK_DUPLICATE_SQL = """
SELECT id, dt, model, count(*) AS rows,
  count(DISTINCT features_str) + max(CASE WHEN features_str IS NULL THEN 1 ELSE 0 END) AS distinct_features,
  min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM feature_packs GROUP BY id, dt, model HAVING count(*) >= 2
"""

LATEST_PACK_SQL = """
SELECT id, dt, model, features_str, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id, dt, model
     ORDER BY ingest_ts DESC, features_str ASC NULLS LAST) AS rn FROM feature_packs)
WHERE rn = 1
"""

HOT_ID_SQL = """
WITH c AS (SELECT dt, model, id, count(*) AS rows FROM feature_packs GROUP BY ALL),
t AS (SELECT dt, model, count(*) AS total FROM feature_packs GROUP BY ALL)
SELECT c.dt, c.model, c.id, c.rows, c.rows / t.total AS share FROM c JOIN t USING (dt, model)
WHERE c.rows > 0.01 * t.total
"""

LATE_PARTITION_SQL = """
SELECT dt, model,
  sum(CASE WHEN ingest_ts >= strptime(dt, '%Y%m%d')::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 2 DAY
      THEN 1 ELSE 0 END)::BIGINT AS late_rows,
  count(*) AS rows, max(ingest_ts) AS last_ingest
FROM feature_packs GROUP BY dt, model HAVING late_rows > 0
"""

DIRTY_SOURCE_SQL = """
WITH a AS (
  SELECT model, string_split(features_str, '_') AS s FROM feature_packs
  WHERE model = 'age_group' AND features_str IS NOT NULL AND len(string_split(features_str, '_')) = 6),
m AS (
  SELECT model, string_split(features_str, '_') AS s FROM feature_packs
  WHERE model = 'marital_status' AND features_str IS NOT NULL AND len(string_split(features_str, '_')) = 4),
l AS (
  SELECT model, 'jr_age' AS field, s[1] AS value FROM a UNION ALL
  SELECT model, 'xinan_age', s[2] FROM a UNION ALL
  SELECT model, 'jl_age', s[3] FROM a UNION ALL
  SELECT model, 'umc_age', s[4] FROM a UNION ALL
  SELECT model, 'yc_age', s[5] FROM a),
k AS (
  SELECT model, 'bank_marital' AS field, s[1] AS value FROM m UNION ALL
  SELECT model, 'insure_marital', s[2] FROM m UNION ALL
  SELECT model, 'resume_marital', s[3] FROM m UNION ALL
  SELECT model, 'survey_marital', s[4] FROM m)
SELECT model, field, value, count(*) AS rows FROM (
  SELECT * FROM l WHERE value <> '' AND value NOT IN ('0','1','2','3','4','5','6','7','8')
  UNION ALL
  SELECT * FROM k WHERE value <> '' AND value NOT IN ('married','single','divorced','widowed'))
GROUP BY ALL
"""

PACK_AGE_SOURCES_SQL = """
SELECT CAST(userid AS VARCHAR) AS id,
  concat_ws('_', coalesce(jr_age, ''), coalesce(xinan_age, ''), coalesce(jl_age, ''), coalesce(umc_age, ''),
            coalesce(yc_age, ''), coalesce(vector, '')) AS features_str
FROM age_sources
WHERE NOT (coalesce(contains(jr_age, '_'), false) OR coalesce(contains(xinan_age, '_'), false)
  OR coalesce(contains(jl_age, '_'), false) OR coalesce(contains(umc_age, '_'), false)
  OR coalesce(contains(yc_age, '_'), false) OR coalesce(contains(vector, '_'), false))
"""

NUMERIC_EQUALITY_SQL = """
SELECT id, dt, s[20] AS house_level FROM (
  SELECT id, dt, string_split(features_str, '_') AS s FROM feature_packs
  WHERE model = 'risk_score' AND len(string_split(features_str, '_')) = 20)
WHERE regexp_full_match(s[20], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND TRY_CAST(s[20] AS DOUBLE) = 3
"""

PACK_FIELD_FILL_RATES_SQL = """
WITH layout(model, n) AS (VALUES ('age_group', 6), ('marital_status', 4), ('income_level', 3), ('risk_score', 20)),
names(model, field, position) AS (VALUES
  ('age_group', 'jr_age', 1), ('age_group', 'xinan_age', 2), ('age_group', 'jl_age', 3), ('age_group', 'umc_age', 4),
  ('age_group', 'yc_age', 5), ('age_group', 'vector', 6),
  ('marital_status', 'bank_marital', 1), ('marital_status', 'insure_marital', 2), ('marital_status', 'resume_marital', 3),
  ('marital_status', 'survey_marital', 4),
  ('income_level', 'bank_income_band', 1), ('income_level', 'tax_income_band', 2), ('income_level', 'spend_vector', 3),
  ('risk_score', 'pay_fail_cnt_3m', 1), ('risk_score', 'loan_app_cnt_180d', 2), ('risk_score', 'night_active_pct', 3),
  ('risk_score', 'game_time_pct', 4), ('risk_score', 'car_interest_pct', 5), ('risk_score', 'parent_interest_pct', 6),
  ('risk_score', 'house_interest_180d_pct', 7), ('risk_score', 'skill_level', 8), ('risk_score', 'life_service_pct', 9),
  ('risk_score', 'other_finance_180d_pct', 10), ('risk_score', 'insurance_pct', 11), ('risk_score', 'transit_pct', 12),
  ('risk_score', 'prev_overdue_7d', 13), ('risk_score', 'house_interest_now_pct', 14),
  ('risk_score', 'dpd_days_this_month', 15), ('risk_score', 'high_risk_all_pct', 16), ('risk_score', 'study_work_pct', 17),
  ('risk_score', 'app_score', 18), ('risk_score', 'withhold_fail_avg_3m', 19), ('risk_score', 'house_level', 20)),
clean AS (
  SELECT p.model, string_split(p.features_str, '_') AS s FROM feature_packs p JOIN layout l USING (model)
  WHERE p.features_str IS NOT NULL AND len(string_split(p.features_str, '_')) = l.n)
SELECT n.model, n.field, CAST(n.position AS INTEGER) AS position, count(*) AS rows,
  count(*) FILTER (WHERE c.s[n.position] <> '') AS filled_rows,
  count(*) FILTER (WHERE c.s[n.position] <> '') / count(*) AS fill_rate
FROM names n JOIN clean c USING (model)
GROUP BY n.model, n.field, n.position
"""

RISK_UNPACKED_SQL = """
WITH p AS (
  SELECT id, dt, string_split(features_str, '_') AS s FROM feature_packs
  WHERE model = 'risk_score' AND features_str IS NOT NULL AND len(string_split(features_str, '_')) = 20)
SELECT id, dt, TRY_CAST(nullif(s[1], '') AS DOUBLE) AS pay_fail_cnt_3m, TRY_CAST(nullif(s[2], '') AS DOUBLE) AS loan_app_cnt_180d, TRY_CAST(nullif(s[3], '') AS DOUBLE) AS night_active_pct, TRY_CAST(nullif(s[4], '') AS DOUBLE) AS game_time_pct, TRY_CAST(nullif(s[5], '') AS DOUBLE) AS car_interest_pct, TRY_CAST(nullif(s[6], '') AS DOUBLE) AS parent_interest_pct, TRY_CAST(nullif(s[7], '') AS DOUBLE) AS house_interest_180d_pct, TRY_CAST(nullif(s[8], '') AS DOUBLE) AS skill_level, TRY_CAST(nullif(s[9], '') AS DOUBLE) AS life_service_pct, TRY_CAST(nullif(s[10], '') AS DOUBLE) AS other_finance_180d_pct, TRY_CAST(nullif(s[11], '') AS DOUBLE) AS insurance_pct, TRY_CAST(nullif(s[12], '') AS DOUBLE) AS transit_pct, TRY_CAST(nullif(s[13], '') AS DOUBLE) AS prev_overdue_7d, TRY_CAST(nullif(s[14], '') AS DOUBLE) AS house_interest_now_pct, TRY_CAST(nullif(s[15], '') AS DOUBLE) AS dpd_days_this_month, TRY_CAST(nullif(s[16], '') AS DOUBLE) AS high_risk_all_pct, TRY_CAST(nullif(s[17], '') AS DOUBLE) AS study_work_pct, TRY_CAST(nullif(s[18], '') AS DOUBLE) AS app_score, TRY_CAST(nullif(s[19], '') AS DOUBLE) AS withhold_fail_avg_3m, TRY_CAST(nullif(s[20], '') AS DOUBLE) AS house_level
FROM p
WHERE len(list_filter(s, lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))) = 0
"""

EXPRESSION_ROUTE_SQL = f"""
SELECT id, dt FROM ({RISK_UNPACKED_SQL})
WHERE coalesce(pay_fail_cnt_3m > 0.05, false) AND coalesce(dpd_days_this_month >= 2, false)
"""
