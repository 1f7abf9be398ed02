"""Test helpers for building small logs and comparing results. All generated rows are synthetic."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.orc as orc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.schema import LABELLED, LOG_SCHEMAS, SCORING, TEMPLATE_SCHEMA

NAN = float("nan")
TABLE_NAMES = ("labelled_log", "scoring_log", "target_templates")
LABELLED_DAYS = ("2023-05-10", "2023-05-11", "2023-05-12", "2023-05-13")
SCORING_DAYS = ("2023-05-14", "2023-05-15", "2023-05-16")

# Edge-case values for each column that allows them. The first value in each list is the default.
EDGE_CASE_VALUES = {
    "uid": [
        "7",
        "0",
        "007",
        "10",
        "2",
        "9223372036854775807",
        *map(str, range(100, 120)),
    ],
    "creative_image_md5": [
        *(c * 32 for c in "abA"),
        "c" * 32 + "\n",
        "na",
        ' a,"b" ',
        "",
        None,
    ],
    "creative_texts": ["Buy now", 'Two\nlines, "quoted"', "", None],
    "master_id": [1, 127, None],
    "campaign_id": [10, 32767, -1, None],
    "plan_id": [100, 101, 2**40, None],
    "agent_id": [3, None, None],
    "media_id": [5, -128, None],
    "imp_id": ["1", "10", "2", "None", "", None, *(f"token{n}" for n in range(40))],
    "adx_app_id": ["app", "App", "app ", "", None],
    "adx_app_name": ["Dice", "🎲", "ｄｉｃｅ", "\ufffd", "None", None],
    "adx_app_pkg": ["com.example.dice", "x" * 3000, None],
    "adx_slot_id": ["slot", "slot=1", "None", "", None],
    "make": [
        "acme",
        "AC ME",
        "ac_me",
        "straße",
        "STRASSE",
        "a\tb",
        "a\u00a0b",
        " _",
        "None",
    ],
    "model": ["m 1", "M_1", "m-1", "华为 p_40", ""],
    "os": [1, 1, 1, 0, None],
    "osv": ["10", "2", "None", "os 9", "", None],
    "net_type": [1, 2, 0, None],
    "carrier": [1, None],
    "region_id": [1, 2, 126, None],
    "ip": ["192.0.2.1", None],
    "bid_floor": [0.1, 0.1, 2.5, 0.0, -1.0, 99999.0, NAN, None],
    "bid": [1.0, 25.0, 25.0, 0.0, -3.5, NAN, None, *(n / 7 for n in range(30))],
}


def data_folder(scale: str) -> str:
    """Return the directory of the supplied test tables for ``scale``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_impression(**overrides) -> dict:
    """Build a log row from default values, applying ``overrides``."""
    defaults = {name: values[0] for name, values in EDGE_CASE_VALUES.items()}
    return {
        **defaults,
        "bid_id": 1,
        "dt": "2023-05-10",
        "bid_time": 1683680400,
        "click": 0,
        **overrides,
    }


def make_edge_case_impressions(
    count: int, days: Sequence[str], seed: int
) -> list[dict]:
    """Generate edge-case rows with repeated IDs. A third of the rows are duplicates of one row."""
    rng = random.Random(seed)

    def sample_impression() -> dict:
        day = rng.choice(days)
        midnight = int(
            datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp()
        )
        return make_impression(
            **{name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()},
            bid_id=rng.randrange(count),
            dt=day,
            bid_time=midnight + rng.randrange(-200_000, 100_000),
            click=int(rng.random() < 0.3),
        )

    rows = [sample_impression() for _ in range(count - count // 3)] + [
        make_impression(dt=days[-2])
    ] * (count // 3)
    rng.shuffle(rows)
    return rows


def make_arrow_log(rows: Iterable[dict], log_name: str = LABELLED) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named log's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LOG_SCHEMAS[log_name]))


def make_spark_log(
    spark: SparkSession, rows: Iterable[dict], log_name: str = LABELLED
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the named log's schema."""
    return spark.createDataFrame(make_arrow_log(rows, log_name), LOG_SCHEMAS[log_name])


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(
    output_dir: Path, labelled: list[dict], scoring: list[dict], targets: dict
) -> str:
    """Write the three input tables. ``targets`` maps each day to the creatives in its template."""
    template_rows = [
        {"creative_image_md5": creative, "dt": day, "line_no": line_no}
        for day, creatives in targets.items()
        for line_no, creative in enumerate(creatives)
    ]
    templates = pa.Table.from_pylist(template_rows, to_arrow_schema(TEMPLATE_SCHEMA))
    tables = (make_arrow_log(labelled), make_arrow_log(scoring, SCORING), templates)
    for name, arrow_table in zip(TABLE_NAMES, tables):
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_day_partitions(log: pa.Table, output_dir: Path) -> None:
    """Write a log in the raw input layout: one ORC directory per day, without the ``dt`` column."""
    for day in log["dt"].unique().to_pylist():
        (output_dir / day).mkdir(parents=True)
        partition = log.filter(pc.field("dt") == day).drop_columns("dt")
        orc.write_table(
            partition, output_dir / day / "part-0.snappy.orc", compression="snappy"
        )


def write_raw_inputs(data_dir: str, output_dir: Path) -> str:
    """Convert the three Parquet input tables to the raw ORC and CSV layout."""
    labelled, scoring, templates = (
        pq.read_table(f"{data_dir}/{n}.parquet") for n in TABLE_NAMES
    )
    write_day_partitions(labelled, output_dir / "train_dataset")
    write_day_partitions(scoring, output_dir / "test_dataset" / "uid_type")
    (output_dir / "submit").mkdir()
    for day, template in templates.to_pandas().groupby("dt"):
        template[["creative_image_md5"]].to_csv(
            output_dir / "submit" / f"submission_{day}.csv"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return True, float(f"{round(value, 9):.7g}")
    return value is not None, value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    expected = collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    actual = sorted(collect_tuples(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def pairwise_auc(scored: Iterable[tuple[float, int]]) -> float | None:
    """Compute the AUC of ``(score, label)`` pairs by comparing every positive with every negative."""
    scored = list(scored)
    positives = [score for score, label in scored if label == 1]
    negatives = [score for score, label in scored if label == 0]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return sum(concordance) / len(concordance) if concordance else None


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
