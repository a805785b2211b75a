"""Typed scans of the platform's tables and a small name-to-DataFrame mapping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lectern.model import COURSE_TABLES, schema_of


def table_path(root: str, table: str) -> str:
    """Location of one table under a dataset folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred.

    The explicit schema keeps the scan lazy (no footer sampling) and lets
    Catalyst push filters and column pruning into the Parquet reader.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(root, table))


class Tables(Mapping[str, DataFrame]):
    """Read-only mapping of table name to DataFrame, with attribute access.

    Tables are read on first use, so an operator only lists the files it
    actually touches.  ``replace`` returns a new mapping with some tables
    swapped, which is how maintenance operators hand back a changed dataset.
    """

    def __init__(
        self,
        frames: Mapping[str, DataFrame] | None = None,
        *,
        spark: SparkSession | None = None,
        root: str | None = None,
        names: Iterable[str] = COURSE_TABLES,
        unique: Iterable[str] = (),
    ) -> None:
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._spark = spark
        self._root = root
        self._names = list(dict.fromkeys([*names, *self._frames]))
        self._unique = frozenset(unique)

    @classmethod
    def read(cls, spark: SparkSession, root: str, names: Iterable[str] = COURSE_TABLES) -> Tables:
        return cls(spark=spark, root=root, names=names)

    @property
    def root(self) -> str | None:
        return self._root

    @property
    def unique(self) -> frozenset[str]:
        """Tables known to hold one row per id already (no copies to collapse)."""
        return self._unique

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._spark is None or self._root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def replace(self, **frames: DataFrame) -> Tables:
        """A new mapping with some tables swapped; swapped tables lose the one-row-per-id mark."""
        merged = {n: self[n] for n in self._names if n not in frames}
        merged.update(frames)
        return Tables(merged, names=[*self._names, *frames], unique=self._unique - set(frames))

    def with_unique(self, **frames: DataFrame) -> Tables:
        """A new mapping with tables swapped for versions known to hold one row per id."""
        out = self.replace(**frames)
        out._unique = self._unique | set(frames)
        return out
