"""Coerce typed source columns to the strings and booleans used by mappings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    regexp_replace,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# The only strings accepted as booleans.
TRUE_STRINGS = ("1", "t", "T", "TRUE", "true", "True")
FALSE_STRINGS = ("0", "f", "F", "FALSE", "false", "False")


def coerce_to_string(column: Column, data_type: DataType) -> Column:
    """Cast a column to string, replacing nulls with empty strings.

    Timestamps are truncated to seconds. Decimals drop trailing fractional zeros, so an ID of 100 becomes ``100``.
    Timezone-aware timestamps are formatted in UTC.
    """
    if isinstance(data_type, TimestampType):
        column = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + expr(
            "INTERVAL 1 MICROSECOND"
        ) * unix_micros(column)
    string_col = column.cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        string_col = substring_index(string_col, ".", 1)
    elif isinstance(data_type, DecimalType) and data_type.scale > 0:
        string_col = regexp_replace(column.try_cast("string"), r"\.?0*$", "")
    return coalesce(string_col, lit(""))


def coerce_to_boolean(
    column: Column, data_type: DataType, *, strict: bool = True
) -> Column:
    """Cast a boolean, integer or string column to boolean, preserving nulls.

    Unrecognized strings fail the job if ``strict`` and become null otherwise. Other types raise ``TypeError`` immediately.
    """
    if isinstance(data_type, (BooleanType, IntegralType, NullType)):
        return column.cast("boolean")
    if not isinstance(data_type, StringType):
        raise TypeError(
            f"a flag must be a boolean, an integer or text, not {data_type.simpleString()}"
        )
    boolean_col = when(column.isin(*TRUE_STRINGS), True).when(
        column.isin(*FALSE_STRINGS), False
    )
    return (
        boolean_col.when(
            column.isNotNull(), raise_error(concat(lit("not a flag: "), column))
        )
        if strict
        else boolean_col
    )


class ExpressionCoercer:
    """Coerces SQL expressions over a DataFrame to string or boolean columns based on their resolved types.

    An invalid expression, such as one referencing an unknown column, fails during analysis without reading data.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._column_types = {
            field.name: field.dataType
            for field in rows.schema
            if field.name.isidentifier()
        }

    def type_of(self, expression: str) -> DataType:
        """Resolve the expression's data type against the DataFrame schema."""
        return (
            self._column_types.get(expression)
            or self._rows.selectExpr(expression).schema[0].dataType
        )

    def text(self, expression: str | None) -> Column:
        """Return the expression as a string column, or an empty string literal if it is unset."""
        return (
            coerce_to_string(expr(expression), self.type_of(expression))
            if expression
            else lit("")
        )

    def flag(self, expression: str, *, strict: bool = True) -> Column:
        """Return the expression as a boolean column."""
        return coerce_to_boolean(
            expr(expression), self.type_of(expression), strict=strict
        )

    def not_skipped(self, skip_if: str | None) -> Column:
        """Return a filter excluding rows where ``skip_if`` is true or null, so a null result never grants access."""
        return ~self.flag(skip_if) if skip_if else lit(True)
