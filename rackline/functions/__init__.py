"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from rackline.functions.dates import DEFAULT_AS_OF, month_cutoff, ntz, sold_on_or_after
from rackline.functions.filters import label_filter, optional
from rackline.functions.labels import person_label
from rackline.functions.money import line_amount, money

__all__ = [
    "DEFAULT_AS_OF",
    "label_filter",
    "line_amount",
    "money",
    "month_cutoff",
    "ntz",
    "optional",
    "person_label",
    "sold_on_or_after",
]
