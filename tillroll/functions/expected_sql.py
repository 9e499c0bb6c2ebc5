"""DuckDB SQL reference implementations of the column functions, for tests to compare against."""

_DASHED = r"(\d\d)-(\d\d)-(\d{4})"
_SLASHED = r"(\d\d)/(\d\d)/(\d{4})"
# Regex for each date format, followed by the capture group indexes of the year, month and day.
_DATE_FORMATS = {
    "MM-dd-yyyy": (_DASHED, 3, 1, 2),
    "dd-MM-yyyy": (_DASHED, 3, 2, 1),
    "yyyy-MM-dd": (r"(\d{4})-(\d\d)-(\d\d)", 1, 2, 3),
    "MM/dd/yyyy": (_SLASHED, 3, 1, 2),
    "dd/MM/yyyy": (_SLASHED, 3, 2, 1),
}


def title(text: str) -> str:
    """Return SQL that trims text and title-cases each space-separated word."""
    words = f"string_split(lower(trim({text}, ' ')), ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def clean_label_sql(text: str) -> str:
    """Return SQL that title-cases a label and replaces null with ``Unknown``."""
    return title(f"coalesce({text}, 'Unknown')")


def category(text: str) -> str:
    """Return SQL that cleans a category label and expands abbreviations."""
    return f"""CASE {clean_label_sql(text)} WHEN 'Elec' THEN 'Electronics' WHEN 'Furn' THEN 'Furniture'
        WHEN 'Home' THEN 'Home Appliances' ELSE {clean_label_sql(text)} END"""


def mask_contact_sql(contact: str) -> str:
    """Return SQL that masks a normalized contact with SHA-256."""
    normalized = f"lower(trim({contact}, ' '))"
    return f"if({normalized} NOT IN ('', 'not provided'), sha256({normalized}), 'MASKED_NONE')"


def nan_to_null_sql(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({value}), NULL, {value})"


def rate(discount: str) -> str:
    """Return SQL that casts a discount to a decimal with four places."""
    return f"try_cast({discount}::VARCHAR AS DECIMAL(7, 4))"


def line_amount_sql(price: str, discount: str = "discount") -> str:
    """Return SQL for the discounted line amount, rounded to the cent."""
    unit_price = f"try_cast({price}::VARCHAR AS DECIMAL(18, 4))::DECIMAL(38, 4)"
    exact_amount = (
        f"{unit_price} * (1 - {rate(discount)}) * try_cast(quantity AS DECIMAL(9, 0))"
    )
    return f"try_cast(round({exact_amount}, 2) AS DECIMAL(18, 2))"


def sum_amounts_sql(amount: str = "revenue") -> str:
    """Return SQL that sums amounts as a decimal."""
    return f"sum({amount})::DECIMAL(28, 2)"


def rounded_ratio_sql(amount: str, divisor: str, precision: int) -> str:
    """Return SQL dividing by a positive divisor, rounded to two places using integer arithmetic."""
    cents, divisor_cents = (
        f"(({value}) * 100)::HUGEINT" for value in (amount, divisor)
    )
    hundredths = (
        f"(200 * abs({cents}) + {divisor_cents}) // nullif(2 * {divisor_cents}, 0)"
    )
    return f"((sign({cents}) * ({hundredths}))::DECIMAL(36, 0) * 0.01)::DECIMAL({precision}, 2)"


def _date_field_sql(pattern: str, group: int = 1) -> str:
    return f"try_cast(regexp_extract(transaction_date, '{pattern}', {group}) AS INTEGER)::BIGINT"


def _valid_date_sql(year: str, month: str, day: str) -> str:
    return (
        f"if({year} BETWEEN 1 AND 9999, try(make_date({year}, {month}, {day})), NULL)"
    )


_DATE_CANDIDATES = {
    name: _valid_date_sql(*(_date_field_sql(f"^{pattern}$", group) for group in groups))
    for name, (pattern, *groups) in _DATE_FORMATS.items()
} | {
    "calendar": _valid_date_sql(
        _date_field_sql(r"\bYEAR=(\d+)"),
        _date_field_sql(r"\bMONTH=(\d+)") + " + 1",
        _date_field_sql(r"\bDAY_OF_MONTH=(\d+)"),
    )
}

RESOLVED_DATE = f"coalesce({', '.join(_DATE_CANDIDATES.values())})"

DATE_RULE = f"""CASE WHEN transaction_date IS NULL THEN 'missing'
    {" ".join(f"WHEN {date_sql} IS NOT NULL THEN '{name}'" for name, date_sql in _DATE_CANDIDATES.items())}
    ELSE 'unparsed' END"""

AVERAGE_ORDER_VALUE = rounded_ratio_sql(sum_amounts_sql(), "count(*)", 18)
