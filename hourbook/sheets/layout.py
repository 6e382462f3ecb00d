"""Configuration of the tabs to load and their target tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from hourbook.sources import schemas

DEFAULT_TEXT_LIMIT = 100
_MAX_CELL_INDEX = 2**31 - 1

TAB_KEYS = ["workbook_id", "tab"]
ROW_KEYS = [*TAB_KEYS, "row_no"]


@dataclass(frozen=True)
class Tab:
    """Load configuration for a tab: its name, the text of its first header cell and its target table.

    The header search covers the first `header_rows` rows and `header_columns` columns (A1:Z100 by default).
    There is no row limit for the records below the header.
    """

    name: str
    first_header: str
    table: str
    schema: StructType
    long_texts: Mapping[str, int] = field(default_factory=dict)
    header_rows: int = 100
    header_columns: int = 26

    def searched_whole(self) -> Self:
        """Return a copy whose header search range covers the entire tab."""
        return replace(
            self, header_rows=_MAX_CELL_INDEX, header_columns=_MAX_CELL_INDEX
        )

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length of each text column, in characters."""
        text_columns = [
            column.name for column in self.schema if column.dataType == schemas.TEXT
        ]
        return {
            name: self.long_texts.get(name, DEFAULT_TEXT_LIMIT) for name in text_columns
        }


# The tabs of an office's workbook, in load order.
USERS_TAB = Tab(
    "Users", "ID", schemas.USERS, schemas.SCHEMAS[schemas.USERS], {"user_country": 1000}
)
ORDER_FORM_TAB = Tab(
    "Order Form",
    "Account ID",
    schemas.ORDER_FORMS,
    schemas.SCHEMAS[schemas.ORDER_FORMS],
    {"lookup_months": 1024},
)
TABS = (USERS_TAB, ORDER_FORM_TAB)


def per_tab(tabs: Sequence[Tab], build_expr: Callable[[Tab], Column]) -> Column:
    """Return a column that evaluates to `build_expr(tab)` for the tab named in each row's `tab` column."""
    return coalesce(*(when(col("tab") == tab.name, build_expr(tab)) for tab in tabs))


def declared_names(tabs: Sequence[Tab]) -> Column:
    """Return an array of the column names declared for each row's tab, in schema order."""
    return per_tab(tabs, lambda tab: lit(tab.schema.names))


def first_header(tabs: Sequence[Tab]) -> Column:
    """Return the expected text of the first header cell for each row's tab."""
    return per_tab(tabs, lambda tab: lit(tab.first_header))
