"""Business rules for data cleaning."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

# Placeholders for missing labels, customer details and contact information.
UNKNOWN = "Unknown"
NOT_PROVIDED = "Not Provided"
NO_CONTACT = "MASKED_NONE"

# Fill values for nulls, by column.
NULL_FILL_VALUES = {
    "city": UNKNOWN,
    "category": UNKNOWN,
    "payment_method": UNKNOWN,
    "sales_channel": UNKNOWN,
    "customer_name": NOT_PROVIDED,
    "customer_email": NOT_PROVIDED,
    "customer_phone": NOT_PROVIDED,
}

# Maps source system category abbreviations to full names.
CATEGORY_NAMES = {"Elec": "Electronics", "Furn": "Furniture", "Home": "Home Appliances"}

# Date formats are tried in order, so an ambiguous date is parsed month first.
DATE_FORMATS = ("MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")

# Customer contact columns (PII), which are never published in plain text.
CONTACT_COLUMNS = ("email", "phone", "customer_email", "customer_phone")


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the cleaning stages. Rules for columns not in the input are skipped."""

    null_fills: Mapping[str, str] = field(default_factory=NULL_FILL_VALUES.copy)
    category_names: Mapping[str, str] = field(default_factory=CATEGORY_NAMES.copy)
    date_formats: tuple[str, ...] = DATE_FORMATS
    contact_columns: tuple[str, ...] = CONTACT_COLUMNS


DEFAULT_RULES = CleaningRules()


def load_rules(path: str | Path) -> CleaningRules:
    """Load cleaning rules from a TOML file. Each setting replaces its default without merging."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    valid_names = [setting.name for setting in fields(CleaningRules)]
    for name, value in settings.items():
        if name not in valid_names:
            raise ValueError(
                f"{path} sets {name}, which is none of {', '.join(valid_names)}"
            )
        expects_list = isinstance(getattr(DEFAULT_RULES, name), tuple)
        if not isinstance(value, list if expects_list else dict):
            raise ValueError(
                f"{path} must give {name} as a {'list' if expects_list else 'table'}"
            )
        settings[name] = tuple(value) if expects_list else value
    return CleaningRules(**settings)
