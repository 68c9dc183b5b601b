"""Validate class labels and parse manually entered ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.text import SPACE_CLASS, first_match

N_CLASSES = 6
UNCLASSIFIED = "Unclassified"


def is_valid_label(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Check whether a label is a valid zero-based class index."""
    return label.between(0, n_classes - 1)


def typed_label(text: Column, n_classes: int = N_CLASSES) -> Column:
    """Parse a class label from a spreadsheet cell such as "3", " 2 " or "5.0", returning null if it is invalid."""
    pattern = rf"^{SPACE_CLASS}*+(0|[1-9]\d{{0,8}})(?:\.\d+)?{SPACE_CLASS}*+\z"
    label = first_match(text.cast("string"), pattern).cast("int")
    return F.when(is_valid_label(label, n_classes), label)
