"""Role-based access policy for the teams. Anything not explicitly granted is denied."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Grant wildcards that match every table (including future tables) and every column.
ANY_TABLE = None
ALL_COLUMNS = None


@dataclass(frozen=True)
class Grant:
    """A role's privilege to use the given SQL verbs on the given tables."""

    role: str
    verbs: Sequence[str]
    tables: Sequence[str] | None
    columns: Sequence[str] | None = ALL_COLUMNS

    def covers(self, verb: Column, table: Column, column: Column) -> Column:
        """Check whether the grant covers a target. A null column means the whole table."""
        is_covered = verb.isin(*self.verbs)
        is_covered &= (
            table.isNotNull() if self.tables is ANY_TABLE else table.isin(*self.tables)
        )
        if self.columns is not ALL_COLUMNS:
            is_covered &= column.isin(*self.columns)
        return is_covered


@dataclass(frozen=True)
class Policy:
    """The set of active grants."""

    grants: Sequence[Grant]

    @property
    def roles(self) -> list[str]:
        """Return the roles that have at least one grant."""
        return list(dict.fromkeys(grant.role for grant in self.grants))

    def verbs(self, role: str) -> list[str]:
        """Return the distinct verbs across all of a role's grants."""
        return list(
            dict.fromkeys(verb for grant in self._of(role) for verb in grant.verbs)
        )

    def readable_tables(self, role: str, tables: Iterable[str]) -> list[str]:
        """Return the tables in which a role may read every column."""
        read_grants = [
            g
            for g in self._of(role)
            if "select" in g.verbs and g.columns is ALL_COLUMNS
        ]
        return [
            table
            for table in tables
            if any(
                grant.tables is ANY_TABLE or table in grant.tables
                for grant in read_grants
            )
        ]

    def allows(self, role: str, verb: Column, table: Column, column: Column) -> Column:
        """Check whether any of the role's grants covers a target. The result is never null."""
        predicates = (grant.covers(verb, table, column) for grant in self._of(role))
        return coalesce(reduce(or_, predicates, lit(False)), lit(False))

    def _of(self, role: str) -> list[Grant]:
        return [grant for grant in self.grants if grant.role == role]


TEAM_POLICY = Policy(
    (
        Grant(
            "logistics", ["select"], ["purchases", "purchase_lines", "catalog_items"]
        ),
        Grant("logistics", ["update"], ["purchases"], ["status", "completed_at"]),
        Grant("analytics", ["select"], ANY_TABLE),
        Grant("sales", ["select", "insert", "update", "delete"], ["catalog_items"]),
    )
)
