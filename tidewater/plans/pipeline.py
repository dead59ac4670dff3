"""Configured SQL pipelines: named sources, SQL steps in order, and outputs, as a plain spec.

A run binds each source to a temporary view (and, when the source has SQL, a derived view over
it), runs the steps in listed order (each step's result becomes a view named after it), then
writes each output. Nothing is read when the spec has no output. Run parameters (the run date, a
provider code) choose locations and table names through templates; values used inside SQL are
passed as named parameters (``:run_date``), never pasted into the text.

The residence pipeline below is the configured daily job expressed this way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.udfs import register_sql_functions
from tidewater.plans.residence import shard_registry, write_registered_shards
from tidewater.session import job_folder
from tidewater.sinks.files import read_dated_shards
from tidewater.tables import read_table

DEFAULT_PROVIDER = "yd"


def dated_location(template: str, run_key: str | None = None, provider: str = DEFAULT_PROVIDER) -> str:
    """Fill a location or table-name template's ``{date}`` (``yyMMdd``, default today in UTC) and
    ``{provider}``; run values choose where data lives, they are never pasted into SQL text."""
    key = run_key or dt.datetime.now(dt.timezone.utc).strftime("%y%m%d")
    return template.format(date=key, provider=provider)


@dataclass(frozen=True)
class Source:
    name: str
    read: Callable[[SparkSession], DataFrame]
    sql: str | None = None
    cache: bool = False


@dataclass(frozen=True)
class Step:
    name: str
    sql: str


@dataclass(frozen=True)
class Output:
    view: str
    write: Callable[[DataFrame], None]


@dataclass(frozen=True)
class Pipeline:
    sources: Sequence[Source]
    steps: Sequence[Step]
    outputs: Sequence[Output]
    params: Mapping[str, object] = field(default_factory=dict)


def run_pipeline(spark: SparkSession, spec: Pipeline) -> dict[str, DataFrame]:
    """Run ``spec``; returns every registered view by name (sources, derived views, steps)."""
    views: dict[str, DataFrame] = {}
    if not spec.outputs:
        return views
    register_sql_functions(spark)
    cached: list[str] = []
    try:
        for src in spec.sources:
            raw = src.read(spark)
            raw.createOrReplaceTempView(src.name)
            views[src.name] = raw
            if src.cache:
                spark.catalog.cacheTable(src.name)
                cached.append(src.name)
            if src.sql:
                derived_name = f"{src.name}_derived"
                derived = spark.sql(src.sql, args=dict(spec.params))
                derived.createOrReplaceTempView(derived_name)
                views[derived_name] = derived
                if src.cache:
                    spark.catalog.cacheTable(derived_name)
                    cached.append(derived_name)
        for step in spec.steps:
            result = spark.sql(step.sql, args=dict(spec.params))
            result.createOrReplaceTempView(step.name)
            views[step.name] = result
        for out in spec.outputs:
            out.write(spark.table(out.view))
    finally:
        for name in cached:
            spark.catalog.uncacheTable(name)
    return views


NEAR_INDOOR_STEP = """
SELECT r.* FROM residence_derived r JOIN cell_derived c ON r.eci = c.eci
WHERE point_distance(r.lon_e7 / 1e7, r.lat_e7 / 1e7, c.cell_lon, c.cell_lat) < 500
"""

RESIDENCE_SOURCE_SQL = """
SELECT * FROM residence
WHERE day IN (:run_date, date_sub(:run_date, 1)) AND city_id > 0 AND location_type = 'ru1'
  AND lon_e7 IS NOT NULL AND lat_e7 IS NOT NULL
"""

CELL_SOURCE_SQL = "SELECT eci, cell_lon, cell_lat FROM cell WHERE coverage_type = '室内'"


def residence_pipeline(data_dir: str, out_root: str, run_date: dt.date, target_schema) -> Pipeline:
    """The residence daily job as a spec: two sources with derived views, one SQL step, the dated target split per
    registered city, and the rows of other cities beside it."""
    target, rest = (dated_location(f"{out_root}/{name}_{{date}}", f"{run_date:%y%m%d}") for name in ("residence_ru1_near_cell", "unrouted"))

    def route(rows: DataFrame) -> None:
        registry = shard_registry(read_table(rows.sparkSession, data_dir, "cell_config"))
        write_registered_shards(rows.to(target_schema), registry, target).write.parquet(rest)

    return Pipeline(
        sources=[
            Source("residence", lambda s: read_table(s, data_dir, "residence_daily"), RESIDENCE_SOURCE_SQL),
            Source("cell", lambda s: read_table(s, data_dir, "cell_config"), CELL_SOURCE_SQL, cache=True),
        ],
        steps=[Step("near_indoor_cell", NEAR_INDOOR_STEP)],
        outputs=[Output("near_indoor_cell", route)],
        params={"run_date": run_date},
    )


def residence_sql_pipeline(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2025, 6, 8)) -> DataFrame:
    """The residence near-indoor-cell job run from its SQL pipeline spec; returns all rows that it found."""
    schema = read_table(spark, data_dir, "residence_daily").schema
    root = job_folder(spark, "residence_sql_pipeline")
    run_pipeline(spark, residence_pipeline(data_dir, root, run_date, schema))
    written = read_dated_shards(spark, f"{root}/residence_ru1_near_cell_{run_date:%y%m%d}", schema, "city_id")
    return written.unionByName(spark.read.schema(schema).parquet(f"{root}/unrouted_{run_date:%y%m%d}"))
