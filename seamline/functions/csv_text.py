r"""Expressions for parsing and serializing CSV fields.

Patterns end in ``\z`` because ``$`` would accept a trailing newline, and use possessive quantifiers
to keep time and stack usage linear in the line length.
"""

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructType

from seamline.errors import SchemaError
from seamline.functions.names import quoted

MISSING = "NA"

# Maps the type codes in a "Column types" line to SQL types.
SQL_TYPES = {"c": "string", "n": "double", "i": "int"}

# Validation patterns for non-null fields of each numeric type.
NUMBER_PATTERNS = {
    "i": r"-?[0-9]{1,9}",
    "n": r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?Inf",
}

_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?)*+)'


def has_valid_quoting(line: str) -> str:
    """Return a SQL predicate checking that every quote encloses a field or is doubled within a quoted field."""
    return f"""(NOT contains({line}, '"') OR {line} RLIKE r'{_VALID_LINE_PATTERN}')"""


def quote_parity(line: str) -> str:
    """Return SQL for the quote count modulo 2, where 1 means the line opens or closes a multiline field."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2"""


def split_fields(line: str) -> str:
    """Return SQL that splits a line into fields, preserving quotes. Most lines have no quotes and skip the regex."""
    quote_aware_split = f"regexp_extract_all(',' || {line}, r'{_FIELD_AFTER_COMMA}')"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Return SQL that strips a quoted field's enclosing quotes and unescapes its doubled quotes."""
    is_quoted = (
        f"""startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"'"""
    )
    return f"""if({is_quoted}, replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def field_text(field: str) -> str:
    """Return SQL for the unquoted field value. Empty and ``NA`` fields become null, even when quoted."""
    return f"""if({field} IN ('', '{MISSING}', '""', '"{MISSING}"'), NULL, {unquote(field)})"""


def are_numbers(type_code: str, *fields: str) -> str:
    """Return SQL that checks, in one regex match, that each field is null or a valid int (``i``) or double (``n``)."""
    return rf"concat_ws('\n', {', '.join(fields)}) RLIKE r'\A(?:(?:{NUMBER_PATTERNS[type_code]})(?:\n|\z))*+\z'"


def format_type_codes(schema: StructType) -> str:
    """Return the schema's type codes for the "Column types" line."""
    codes = {StringType: "c", DoubleType: "n", IntegralType: "i"}
    if unsupported_cols := [
        field.name for field in schema if not isinstance(field.dataType, tuple(codes))
    ]:
        raise SchemaError(
            f"only text, doubles and whole numbers can be published, not {unsupported_cols}"
        )
    return "".join(
        code
        for field in schema
        for dtype, code in codes.items()
        if isinstance(field.dataType, dtype)
    )


def format_record(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as a CSV record.

    Adjacent double columns share one ``transform`` call to keep the expression small for wide tables.
    """
    fields = []
    for code, group in itertools.groupby(
        zip(format_type_codes(schema), schema.names), key=lambda column: column[0]
    ):
        names = [quoted(name) for _, name in group]
        if code == "n":
            fields.append(
                f"transform(array({', '.join(names)}), number -> {_format_double('number')})"
            )
        elif code == "i":
            fields += [f"coalesce(string({name}), '{MISSING}')" for name in names]
        else:
            fields += map(_format_text, names)
    return F.expr(f"concat_ws(',', {', '.join(fields)})")


def _format_text(text: str) -> str:
    needs_quotes = " OR ".join(
        f"contains({text}, '{character}')" for character in (",", '"', r"\n", r"\r")
    )
    return f"""CASE
        WHEN {text} IS NULL THEN '{MISSING}'
        WHEN {needs_quotes} THEN '"' || replace({text}, '"', '""') || '"'
        ELSE {text}
    END"""


def _format_double(number: str) -> str:
    """Return SQL that formats a double as the shortest round-trip decimal, without scientific notation."""
    return f"""CASE
        WHEN {number} IS NULL OR isnan({number}) THEN '{MISSING}'
        WHEN abs({number}) < 1e15 AND {number} = rint({number}) THEN string(bigint({number}))
        WHEN abs({number}) >= 1e-3 AND abs({number}) < 1e7 THEN string({number})
        WHEN abs({number}) = double('inf') THEN if({number} < 0, '-Inf', 'Inf')
        ELSE if({number} < 0, '-', '') || {_expand_scientific_notation(f"abs({number})")}
    END"""


def _expand_scientific_notation(magnitude: str) -> str:
    """Return SQL for the plain decimal form of a magnitude that the JVM formats in scientific notation.

    For these values, JVMs before version 19 can emit unnecessary digits, such as 1.9999999999999998E23
    for 2e23. Jackson, which ships with Spark, avoids this but always emits at least two digits.
    """
    one_digit = f"format_string('%.0E', {magnitude})"
    shortest = f"reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {magnitude}, true)"
    formatted = f"if(double({one_digit}) = {magnitude}, {one_digit}, {shortest})"
    digits = "trim(TRAILING '0' FROM replace(substring_index(printed, 'E', 1), '.'))"
    decimal_pos = "(int(substring_index(printed, 'E', -1)) + 1)"
    return f"""transform(array({formatted}), printed -> CASE
        WHEN {decimal_pos} <= 0 THEN '0.' || repeat('0', -{decimal_pos}) || {digits}
        WHEN {decimal_pos} >= length({digits}) THEN rpad({digits}, {decimal_pos}, '0')
        ELSE left({digits}, {decimal_pos}) || '.' || substring({digits}, {decimal_pos} + 1)
    END)[0]"""
