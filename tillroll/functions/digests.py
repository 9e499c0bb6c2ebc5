"""Hash expressions for masking contact details and fingerprinting rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
    xxhash64,
)

from tillroll.rules import NO_CONTACT, NOT_PROVIDED
from tillroll.schemas import quoted


def normalize_contact(contact: Column) -> Column:
    """Trim and lowercase an email or phone number; blanks and placeholders become null."""
    normalized = lower(trim(contact))
    return when(~normalized.isin("", NOT_PROVIDED.lower()), normalized)


def mask_contact(contact: Column) -> Column:
    """Pseudonymize a normalized contact with a SHA-256 hash that is stable across runs.

    The hash is unsalted, so it is vulnerable to dictionary attacks.
    """
    return coalesce(sha2(normalize_contact(contact), 256), lit(NO_CONTACT))


def pack_digest(text: Column) -> Column:
    """Encode text as binary without collisions, packing hex digests to about half their size."""
    is_digest = text.rlike(r"\A[0-9a-f]{64}\z")
    tagged_text = concat(lit(b"t"), text.cast("binary"))
    return when(is_digest, concat(lit(b"d"), unhex(text))).otherwise(tagged_text)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash shared by rows that ``distinct`` would merge, with rare collisions."""
    return xxhash64(*map(quoted, columns))


def row_fingerprint(dtypes: Iterable[tuple[str, str]]) -> Column:
    """Return a 32-byte fingerprint shared by exactly the rows that ``distinct`` would merge.

    ``dtypes`` holds (name, SQL type) pairs, as in ``DataFrame.dtypes``, in any order.
    """

    def canonicalize(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = col(quoted(name))
        return (value + 0.0 if dtype == "double" else value).alias(name)

    row = struct(*(canonicalize(name, dtype) for name, dtype in sorted(dtypes)))
    return unhex(sha2(to_json(row, {"ignoreNullFields": "true"}), 256))
