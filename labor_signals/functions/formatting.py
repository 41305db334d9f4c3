"""Number formatting and string templating for columns."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allows the maximum number of fractional digits a double can require.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def format_figure(
    value: Column | str, decimals: int = 0, signed: bool = False
) -> Column:
    """Format a number with thousands separators, rounding half away from zero.

    Floating-point error is rounded off first, so 0.145 * 100 formats as 15. If `signed`, values
    that are non-negative after rounding get a '+' prefix. Null input returns null.
    """
    rounded = F.round(F.round(value, 9), decimals)
    formatted = F.format_number(rounded, decimals)
    return (
        F.concat(F.when(rounded >= 0, "+").otherwise(""), formatted)
        if signed
        else formatted
    )


def format_plain_decimal(value: Column | str) -> Column:
    """Format as the shortest decimal with a fractional digit and no exponent: 100.0, 0.0005."""
    return F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT))


def get_template_fields(template: str) -> list[str]:
    """Return the names of a template's `{placeholders}`."""
    return [name for _, name, _, _ in Formatter().parse(template) if name is not None]


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each `{name}` in the template with its field; null if any referenced field is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(fields[name])
    return F.concat(*parts)
