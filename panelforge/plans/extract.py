"""Extraction: request lists, response checks and the API-to-raw landing.

Requests are built from the two catalogues.  Responses are checked (status,
envelope, paging) and exploded into observations on the executors that read
them.  Landing writes one CSV dataset per indicator with dynamic overwrite,
so landing one indicator leaves the others in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import envelope as env
from panelforge.functions.parsing import is_missing_value, parse_year
from panelforge.operators import responses as resp
from panelforge.operators.labels import label_by_api_code, tag_indicator
from panelforge.operators.cleaning import usable_observations
from panelforge.plans.reference_sql import RESPONSES_CTE, missing_sql, value_sql, year_sql
from panelforge.sources import files
from panelforge.sources.api import Transport, fetch_responses, http_transport
from panelforge.sources.tables import PanelTables
from panelforge.workspace import run_folder, stored

log = logging.getLogger(__name__)

DEFAULT_BASE = "https://indicators.example.invalid/v2"
DEFAULT_PER_PAGE = 1000

RAW_DATASET_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("dataset", T.StringType()),
    ]
)
LABELLED_DATASET_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("dataset", T.StringType()),
    ]
)


# ---------------------------------------------------------------- requests


def api_indicators(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("api_code").isNotNull())


def request_url_column(base: str, countries: str, code: str, per_page: int):
    return F.concat(
        F.lit(f"{base}/country/"),
        F.col(countries),
        F.lit("/indicator/"),
        F.col(code),
        F.lit(f"?format=json&per_page={per_page}"),
    )


def country_codes(countries: DataFrame):
    """All catalogue country codes, sorted, as one array value.

    A scalar subquery: Spark evaluates it once and hands the array (one entry
    per catalogue country) to every task, so pairing indicators with countries
    needs neither a join nor a collect to the driver.
    """
    return countries.agg(F.sort_array(F.collect_list("country_code"))).scalar()


def request_grid_of(catalog: DataFrame, countries: DataFrame) -> DataFrame:
    """Every API indicator paired with every catalogue country."""
    api = catalog.where(F.col("source_kind") == F.lit("api")).select("indicator_id", "api_code")
    return api.select("indicator_id", "api_code", F.explode(country_codes(countries)).alias("country_code"))


def request_urls(
    catalog: DataFrame, countries: DataFrame, base: str = DEFAULT_BASE, per_page: int = DEFAULT_PER_PAGE
) -> DataFrame:
    """One URL per catalogued API code and country code."""
    pairs = api_indicators(catalog).select(
        "api_code", F.explode(country_codes(countries)).alias("country_code")
    )
    return pairs.select(
        "api_code", "country_code", request_url_column(base, "country_code", "api_code", per_page).alias("url")
    )


def batched_request_urls(
    catalog: DataFrame, countries: DataFrame, base: str = DEFAULT_BASE, per_page: int = DEFAULT_PER_PAGE
) -> DataFrame:
    """One URL per API code asking for every country, codes sorted and joined by ';'."""
    joined = api_indicators(catalog).select(
        "api_code", F.array_join(country_codes(countries), ";").alias("countries")
    )
    return joined.select(
        "api_code", "countries", request_url_column(base, "countries", "api_code", per_page).alias("url")
    )


# ---------------------------------------------------------------- landing


def api_observations(responses: DataFrame, catalog: DataFrame, label_col: str = "extract_name") -> DataFrame:
    """Accepted observations labelled with the catalogue ``label_col``."""
    obs = resp.accepted_observations(responses, keep=("batch_id", "indicator_code"))
    return label_by_api_code(obs, catalog, label_col=label_col)


def land_datasets(
    landed: DataFrame, raw_root: str, names: set[str], labelled: bool = False
) -> None:
    """Replace the datasets called ``names`` by the rows of ``landed(country, date, value, dataset)``.

    A dataset without rows becomes an empty one instead of keeping stale lines.
    Other datasets stay as they are.
    """
    files.write_raw_datasets(landed, raw_root, keep_dataset_col="indicator" if labelled else None)
    present = {r.dataset for r in landed.select("dataset").distinct().collect()}
    header = ["country", "date", "value"] + (["indicator"] if labelled else [])
    for name in sorted(names - present):
        files.empty_raw_dataset(landed.sparkSession, raw_root, name, header)


def fail_on_first(rejected: DataFrame, what: str) -> None:
    first = rejected.limit(1).collect()
    if first:
        raise RuntimeError(f"rejected {what} {first[0][0]}: {first[0].reason}")


def api_to_raw_job(
    spark: SparkSession,
    responses: DataFrame,
    catalog: DataFrame,
    raw_root: str,
    quarantine_path: str,
    strict: bool = True,
    labelled: bool = True,
) -> DataFrame:
    """Land accepted observations as one CSV dataset per indicator.

    Responses are parsed and judged first; rejected ones are written to
    ``quarantine_path`` with their reason, and in strict mode any rejection
    stops the job before a dataset is touched.  Each indicator's dataset is
    replaced on its own; an API indicator without accepted rows gets an empty
    dataset rather than keeping stale lines.  Returns the landed observations.
    """
    judged = resp.judged_observations(responses)
    resp.rejections(judged).write.mode("overwrite").parquet(quarantine_path)
    if strict:
        fail_on_first(spark.read.parquet(quarantine_path), "response")
    obs = label_by_api_code(judged.where("position IS NOT NULL"), catalog, label_col="extract_name")
    wanted = {r.extract_name for r in api_indicators(catalog).select("extract_name").collect()}
    land_datasets(
        obs.select("country", "date", "value", F.col("indicator").alias("dataset")), raw_root, wanted, labelled
    )
    return obs


def latest_batch_per_indicator(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """Rows of the last batch landed for each indicator.

    Batches land in order of their greatest ``fetched_at`` (ties: greater
    ``batch_id`` last), so each indicator keeps the batch with the greatest
    ``(batch_fetched_at, batch_id)`` among those with an accepted response for it,
    be it an empty one.
    """
    batch_time = responses.groupBy("batch_id").agg(F.max("fetched_at").alias("batch_fetched_at"))
    carried = landed.select("dataset", "batch_id").distinct().join(batch_time, "batch_id")
    last = carried.groupBy("dataset").agg(
        F.max(F.struct("batch_fetched_at", "batch_id")).getField("batch_id").alias("batch_id")
    )
    return landed.join(last, ["dataset", "batch_id"], "left_semi")


def land_batches(responses: DataFrame, catalog: DataFrame, raw_root: str) -> None:
    """The raw zone after landing every batch in order, each replacing the datasets it carries."""
    accepted = resp.judged_observations(responses).where(F.col("outcome") == F.lit(env.OK))
    landed = label_by_api_code(accepted, catalog, label_col="file_name").select(
        "batch_id", "position", "country", "date", "value", F.col("indicator").alias("dataset")
    )
    names = {r.dataset for r in landed.select("dataset").distinct().collect() if r.dataset is not None}
    rows = latest_batch_per_indicator(landed, responses).where("position IS NOT NULL")
    land_datasets(rows.select("country", "date", "value", "dataset"), raw_root, names)


def fetch_answers(requests: DataFrame, transport: Transport = http_transport, timeout: float = 30.0) -> DataFrame:
    """All pages that answer ``requests(url)``: request, url, status, body and error.

    The first page tells how many there are; the others are asked for under the
    same URL with ``&page=`` and their number.
    """
    first = stored(fetch_responses(requests, transport, timeout).withColumn("request", F.col("url")), "answers")
    pages = env.paging(env.parse_body("body"), "pages", "int")
    usable = F.when(F.col("status") == 200, pages)
    more = first.select("request", F.explode(F.when(usable > 1, F.sequence(F.lit(2), usable))).alias("page"))
    asked = more.select("request", F.concat("request", F.lit("&page="), "page").alias("url"))
    answers = stored(fetch_responses(asked, transport, timeout), "answers").join(asked.distinct(), "url")
    return first.unionByName(answers)


def catalogue_to_raw_job(
    spark: SparkSession,
    requests: DataFrame,
    catalog: DataFrame,
    raw_root: str,
    rejected_path: str,
    transport: Transport = http_transport,
    timeout: float = 30.0,
    strict: bool = True,
) -> None:
    """Fetch ``requests(api_code, url)`` and land one labelled CSV dataset per indicator.

    A request counts only if each of its pages came with status 200 and a list
    of observations.  All answers are judged before a dataset is replaced; the
    requests rejected go to ``rejected_path`` with the reason, and in strict mode
    one of them is enough to stop the job with the raw zone as it was.
    """
    answers = fetch_answers(requests.select("url"), transport, timeout)
    items = env.observations(env.parse_body("body"))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(
        ~env.status_accepted("status"), F.lit(env.STATUS)
    ).when(items.isNull(), F.lit(env.ENVELOPE))
    parsed = answers.select("request", reason.alias("reason"), F.posexplode_outer(items).alias("position", "el"))
    fields = [env.observation_field(F.col("el"), name).alias(name) for name in ("country", "date", "value")]
    judged = stored(parsed.select("request", "reason", "position", *fields), "judged-answers")
    bad = judged.groupBy("request").agg(F.min("reason").alias("reason")).where("reason IS NOT NULL")
    bad.write.mode("overwrite").parquet(rejected_path)
    rejected = spark.read.parquet(rejected_path)
    if strict:
        fail_on_first(rejected, "request")
    accepted = judged.where("position IS NOT NULL").join(rejected, "request", "left_anti")
    coded = accepted.join(requests.select(F.col("url").alias("request"), F.col("api_code").alias("indicator_code")), "request")
    obs = label_by_api_code(coded, catalog, label_col="extract_name")
    wanted = {r.extract_name for r in api_indicators(catalog).select("extract_name").collect()}
    land_datasets(obs.select("country", "date", "value", F.col("indicator").alias("dataset")), raw_root, wanted, labelled=True)


def read_labelled_datasets(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows of all labelled CSV datasets below ``raw_root``."""
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema(LABELLED_DATASET_SCHEMA).csv(raw_root)
    return back.select("country", "date", "value", "indicator")


# ---------------------------------------------------------------- queries


def check_http_status(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    """Each response flagged accepted or rejected by its status alone."""
    r = PanelTables(spark, root).responses
    return r.select("response_id", "status", env.status_accepted("status", mode).alias("accepted"))


def check_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Each status-200 response with its envelope error (or null)."""
    classified = resp.classify(PanelTables(spark, root).responses.where(F.col("status") == 200))
    error = F.when(F.col("outcome") != F.lit(env.OK), F.col("outcome"))
    return classified.select("response_id", error.alias("error"))


def explode_envelope(spark: SparkSession, root: str) -> DataFrame:
    """One row per observation of element 1 of any response, fields extracted."""
    classified = resp.classify(PanelTables(spark, root).responses)
    return resp.explode_observations(classified)


def flatten_observation(spark: SparkSession, root: str) -> DataFrame:
    """Country name, date and value of each observation of status-200 responses."""
    classified = resp.classify(PanelTables(spark, root).responses.where(F.col("status") == 200))
    return resp.explode_observations(classified).select("response_id", "country", "date", "value")


def api_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Land every accepted response into a fresh raw zone; return the landed rows."""
    t = PanelTables(spark, root)
    base = run_folder(spark, "extract")
    landed = api_to_raw_job(spark, t.responses, t.indicators, f"{base}/raw", f"{base}/rejected", strict=False)
    return landed.select(
        "response_id", "batch_id", "indicator", "country", "date", "value"
    )


def append_series(spark: SparkSession, root: str) -> DataFrame:
    """All accepted observations of each indicator stacked into one table."""
    t = PanelTables(spark, root)
    return api_observations(t.responses, t.indicators).select("indicator", "country", "date", "value")


def raw_csv_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Accepted observations landed as labelled CSV datasets and read back."""
    t = PanelTables(spark, root)
    path = f"{run_folder(spark, 'extract')}/raw"
    obs = api_observations(t.responses, t.indicators)
    files.write_raw_datasets(
        obs.select("country", "date", "value", F.col("indicator").alias("dataset")),
        path,
        keep_dataset_col="indicator",
    )
    return read_labelled_datasets(spark, path)


def raw_csv_landing(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone after landing every batch in order, read back per dataset."""
    t = PanelTables(spark, root)
    path = f"{run_folder(spark, 'extract')}/raw"
    land_batches(t.responses, t.indicators, path)
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema(RAW_DATASET_SCHEMA).csv(path)
    return back.select("dataset", "country", "date", "value")


def response_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Responses per ingest batch and outcome."""
    classified = resp.classify(PanelTables(spark, root).responses)
    return classified.groupBy("batch_id", "outcome").agg(F.count(F.lit(1)).alias("responses"))


def truncated_responses(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 responses declaring more pages than were read."""
    classified = resp.classify(PanelTables(spark, root).responses.where(F.col("status") == 200))
    trunc = resp.keep_where(classified, F.col("outcome") == F.lit(env.TRUNCATED))
    returned = F.size(env.observations(F.col("parsed")))
    total = env.paging(F.col("parsed"), "total", "bigint")
    return trunc.select(
        "response_id",
        "url",
        env.paging(F.col("parsed"), "pages", "int").alias("pages"),
        total.alias("total"),
        returned.alias("returned"),
        (total - returned).alias("missing"),
    )


def retry_report(spark: SparkSession, root: str) -> DataFrame:
    """URLs fetched more than once in a batch, and whether the last try was accepted."""
    classified = resp.classify(PanelTables(spark, root).responses)
    ok = F.col("outcome") == F.lit(env.OK)
    last = F.max(F.struct("fetched_at", "response_id", ok.alias("ok")))
    return (
        classified.groupBy("batch_id", "url")
        .agg(
            F.count(F.lit(1)).alias("tries"),
            F.count(F.when(ok, F.lit(1))).alias("accepted_tries"),
            last.getField("ok").alias("last_accepted"),
        )
        .where(F.col("tries") >= 2)
    )


def reconcile_api_vs_raw(spark: SparkSession, root: str) -> DataFrame:
    """Annual means from API responses next to those from raw lines."""
    t = PanelTables(spark, root)
    api = api_observations(t.responses, t.indicators, label_col="label")
    api = api.select("indicator", "country", parse_year("date").alias("year"), "value").where(
        F.col("year").isNotNull() & ~is_missing_value("value")
    )
    api_mean = api.groupBy("indicator", "country", "year").agg(F.avg("value").alias("api_mean"))
    raw = usable_observations(tag_indicator(t.raw, t.indicators))
    raw_mean = raw.groupBy("indicator", "country", "year").agg(F.avg("value").alias("raw_mean"))
    a, b = api_mean.alias("a"), raw_mean.alias("b")
    cond = (
        (F.col("a.indicator").eqNullSafe(F.col("b.indicator")))
        & (F.col("a.country").eqNullSafe(F.col("b.country")))
        & (F.col("a.year") == F.col("b.year"))
    )
    return a.join(b, cond).select(
        "a.indicator",
        "a.country",
        "a.year",
        "api_mean",
        "raw_mean",
        F.abs(F.col("api_mean") - F.col("raw_mean")).alias("abs_diff"),
    )


def request_grid(spark: SparkSession, root: str) -> DataFrame:
    t = PanelTables(spark, root)
    return request_grid_of(t.indicators, t.countries)


def request_url(spark: SparkSession, root: str) -> DataFrame:
    t = PanelTables(spark, root)
    return request_urls(t.indicators, t.countries)


def batched_request_url(spark: SparkSession, root: str) -> DataFrame:
    t = PanelTables(spark, root)
    return batched_request_urls(t.indicators, t.countries)


# ------------------------------------------------- reference SQL (DuckDB)

CHECK_HTTP_STATUS_SQL = """
SELECT response_id, status, coalesce(status = 200, false) AS accepted FROM api_responses"""

CHECK_ENVELOPE_SQL = f"""WITH {RESPONSES_CTE}
SELECT response_id, CASE WHEN outcome = 'ok' THEN NULL ELSE outcome END AS error
FROM classified WHERE status = 200"""

EXPLODE_ENVELOPE_SQL = f"""WITH {RESPONSES_CTE}
SELECT response_id, position, country_id, country, date, value FROM observations"""

FLATTEN_OBSERVATION_SQL = f"""WITH {RESPONSES_CTE}
SELECT o.response_id, o.country, o.date, o.value
FROM observations o JOIN api_responses r USING (response_id) WHERE r.status = 200"""

API_TO_RAW_SQL = f"""WITH {RESPONSES_CTE}
SELECT o.response_id, o.batch_id, c.extract_name AS indicator, o.country, o.date, o.value
FROM observations o LEFT JOIN indicator_catalog c ON c.api_code = o.indicator_code
WHERE o.outcome = 'ok'"""

APPEND_SERIES_SQL = f"""WITH {RESPONSES_CTE}
SELECT c.extract_name AS indicator, o.country, o.date, o.value
FROM observations o LEFT JOIN indicator_catalog c ON c.api_code = o.indicator_code
WHERE o.outcome = 'ok'"""

RAW_CSV_LABELLED_SQL = f"""WITH {RESPONSES_CTE}
SELECT o.country, o.date, o.value, c.extract_name AS indicator
FROM observations o LEFT JOIN indicator_catalog c ON c.api_code = o.indicator_code
WHERE o.outcome = 'ok'"""

RAW_CSV_LANDING_SQL = f"""WITH {RESPONSES_CTE},
batch_time AS (SELECT batch_id, max(fetched_at) AS t FROM api_responses GROUP BY batch_id),
landed AS (
  SELECT c.file_name AS dataset, o.batch_id, o.country, o.date, o.value
  FROM observations o JOIN indicator_catalog c ON c.api_code = o.indicator_code
  WHERE o.outcome = 'ok'
),
last_batch AS (
  SELECT dataset, arg_max(l.batch_id, (b.t, l.batch_id)) AS batch_id
  FROM (SELECT DISTINCT dataset, batch_id FROM landed) l JOIN batch_time b USING (batch_id)
  GROUP BY dataset
)
SELECT dataset, country, date, value FROM landed JOIN last_batch USING (dataset, batch_id)"""

RESPONSE_ERROR_REPORT_SQL = f"""WITH {RESPONSES_CTE}
SELECT batch_id, outcome, count(*) AS responses FROM classified GROUP BY 1, 2"""

TRUNCATED_RESPONSES_SQL = f"""WITH {RESPONSES_CTE}
SELECT response_id, url,
       TRY_CAST(json_extract(j, '$[0].pages') AS INTEGER) AS pages,
       TRY_CAST(json_extract(j, '$[0].total') AS BIGINT) AS total,
       CAST(json_array_length(j, '$[1]') AS INTEGER) AS returned,
       TRY_CAST(json_extract(j, '$[0].total') AS BIGINT) - json_array_length(j, '$[1]') AS missing
FROM classified WHERE status = 200 AND outcome = 'truncated'"""

RETRY_REPORT_SQL = f"""WITH {RESPONSES_CTE}
SELECT batch_id, url, count(*) AS tries, count(*) FILTER (WHERE outcome = 'ok') AS accepted_tries,
       arg_max(outcome = 'ok', (fetched_at, response_id)) AS last_accepted
FROM classified GROUP BY 1, 2 HAVING count(*) >= 2"""

RECONCILE_API_VS_RAW_SQL = f"""WITH {RESPONSES_CTE},
api AS (
  SELECT c.label AS indicator, o.country, {year_sql('o.date')} AS year, o.value
  FROM observations o LEFT JOIN indicator_catalog c ON c.api_code = o.indicator_code
  WHERE o.outcome = 'ok'
),
api_mean AS (
  SELECT indicator, country, year, avg(value) AS api_mean FROM api
  WHERE year IS NOT NULL AND NOT {missing_sql('value')} GROUP BY 1, 2, 3
),
raw AS (
  SELECT c.label AS indicator, r.country, {year_sql('r.date')} AS year, {value_sql('r.value')} AS value
  FROM raw_observations r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file
),
raw_mean AS (
  SELECT indicator, country, year, avg(value) AS raw_mean FROM raw
  WHERE year IS NOT NULL AND NOT {missing_sql('value')} GROUP BY 1, 2, 3
)
SELECT a.indicator, a.country, a.year, api_mean, raw_mean, abs(api_mean - raw_mean) AS abs_diff
FROM api_mean a JOIN raw_mean b
  ON a.indicator IS NOT DISTINCT FROM b.indicator AND a.country IS NOT DISTINCT FROM b.country
 AND a.year = b.year"""

REQUEST_GRID_SQL = """
SELECT i.indicator_id, i.api_code, c.country_code
FROM indicator_catalog i CROSS JOIN country_catalog c WHERE i.source_kind = 'api'"""

REQUEST_URL_SQL = f"""
SELECT i.api_code, c.country_code,
       '{DEFAULT_BASE}/country/' || c.country_code || '/indicator/' || i.api_code
       || '?format=json&per_page={DEFAULT_PER_PAGE}' AS url
FROM indicator_catalog i CROSS JOIN country_catalog c WHERE i.api_code IS NOT NULL"""

BATCHED_REQUEST_URL_SQL = f"""
WITH codes AS (SELECT string_agg(country_code, ';' ORDER BY country_code COLLATE C) AS countries FROM country_catalog)
SELECT i.api_code, countries,
       '{DEFAULT_BASE}/country/' || countries || '/indicator/' || i.api_code
       || '?format=json&per_page={DEFAULT_PER_PAGE}' AS url
FROM indicator_catalog i CROSS JOIN codes WHERE i.api_code IS NOT NULL"""
