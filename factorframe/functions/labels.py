"""Printing of class values and composite class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "NA"
LABEL_SEPARATOR = " & "


def class_text(col: str | Column) -> Column:
    """Shortest decimal text of a class value (-0.5, 0, 0.5); NA when missing."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c.cast("string"), r"\.0$", "")
    return (F.when(c.isNull(), F.lit(MISSING_LABEL))
            .when(c == 0, F.lit("0"))
            .otherwise(text))


def class_label(cols: list[str], sep: str = LABEL_SEPARATOR) -> Column:
    """Join the printed values of several class columns into one label."""
    return F.concat_ws(sep, *[class_text(c) for c in cols])


def sign_label(col: str | Column) -> Column:
    """'neg', 'zero' or 'pos' by the sign of a value; NULL when missing."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c < 0, F.lit("neg")).when(c == 0, F.lit("zero"))
            .when(c > 0, F.lit("pos")))
