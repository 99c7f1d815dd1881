"""Readers for the player tables, with up-front column checks.

Parquet scans are lazy: Spark lists files and reads footers now, and prunes
columns and pushes filters into the scan when the plan runs. Each reader
checks only the columns the tables are known to carry, so a missing column
fails early with a readable message instead of deep inside analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY_FIELDS = [
    T.StructField("playerid", T.LongType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("clientid", T.LongType()),
]

ACTIONS_SCHEMA = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("day", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("wherechannel", T.StringType()),
        T.StructField("objgameid", T.LongType()),
        T.StructField("objprod", T.StringType()),
        T.StructField("gametype", T.StringType()),
        T.StructField("magnvalconv", T.DecimalType(18, 2)),
        T.StructField("magnwinconv", T.DecimalType(18, 2)),
        T.StructField("playerseniority", T.IntegerType()),
        T.StructField("playerd2play", T.IntegerType()),
        T.StructField("playerd2playgame", T.IntegerType()),
        T.StructField("playerd2playgametype", T.IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("prod", T.StringType()),
        T.StructField("gameid", T.LongType()),
    ]
    + [
        T.StructField(c, T.DecimalType(28, 2))
        for c in (
            "waghistconv", "winhistconv",
            "wagd0conv", "wagd1conv", "wagd7conv", "wagd30conv",
            "wind0conv", "wind1conv", "wind7conv", "wind30conv",
        )
    ]
)

OTHER_SNAPSHOT_SCHEMA = T.StructType(
    KEY_FIELDS
    + [T.StructField(c, T.DecimalType(28, 2)) for c in ("deposithistconv", "withdrawhistconv", "bonushistconv")]
)

GAME_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("gameid", T.LongType()),
        T.StructField("gametype", T.StringType()),
        T.StructField("prod", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("release_day", T.DateType()),
    ]
)

SCHEMAS = {
    "daily_action": ACTIONS_SCHEMA,
    "player_profile": SNAPSHOT_SCHEMA,
    "player_profile_other": OTHER_SNAPSHOT_SCHEMA,
    "game_catalog": GAME_CATALOG_SCHEMA,
}

# Columns the KPIs cannot do without; the rest are checked when used.
REQUIRED = {
    "daily_action": ("playerid", "customerid", "clientid", "day", "type", "playerseniority"),
    "player_profile": ("playerid", "customerid", "clientid", "type"),
    "player_profile_other": ("playerid", "customerid", "clientid"),
    "game_catalog": ("gameid",),
}


def check_columns(df: DataFrame, required, what: str) -> DataFrame:
    have = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; it has {df.columns}")
    return df


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table; ``name`` selects the column check."""
    df = spark.read.parquet(path)
    if name in REQUIRED:
        check_columns(df, REQUIRED[name], name)
    return df


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "daily_action")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "player_profile")


def read_other_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "player_profile_other")


def read_game_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "game_catalog")


def table_path(folder: str, name: str) -> str:
    """Location of a named table in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def registered_table(spark: SparkSession, registered: str, name: str) -> DataFrame:
    """The catalog table or view ``registered``, with the column check of the
    input ``name``. A name that isn't registered is an error."""
    if not spark.catalog.tableExists(registered):
        raise KeyError(f"no table or view is registered as {registered!r}")
    return check_columns(spark.table(registered), REQUIRED[name], registered)


class Tables:
    """Named inputs in one folder, read on first use.

    This is the name-to-location mapping callers hand to the ad-hoc SQL entry
    point; unknown names raise instead of falling back to another table.
    """

    def __init__(self, spark: SparkSession, folder: str, names=None):
        self.spark = spark
        self.folder = folder
        self.names = tuple(names) if names else tuple(SCHEMAS)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(f"unknown table {name!r}; known: {list(self.names)}")
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.folder, name), name)
        return self._cache[name]

    @property
    def actions(self) -> DataFrame:
        return self["daily_action"]

    @property
    def snapshot(self) -> DataFrame:
        return self["player_profile"]

    @property
    def other_snapshot(self) -> DataFrame:
        return self["player_profile_other"]

    @property
    def game_catalog(self) -> DataFrame:
        return self["game_catalog"]
