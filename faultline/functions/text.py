"""Text columns built from summary rows.

All of these are plain Spark SQL expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.schema import FRAMES

# ASCII white space as the feature step splits it: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_text(frames: int = 2) -> Column:
    """Time, level, thread, message and the first ``frames`` frames, joined by
    single spaces. NULL parts are skipped; empty strings are kept as parts."""
    parts = ["date_time", "log_level", "multi_thread_id", "message", *FRAMES[:frames]]
    return F.concat_ws(" ", *[F.col(p) for p in parts])


def split_dotted(col) -> Column:
    """Every '.' becomes one space, so package and class names become words."""
    return F.translate(_col(col), ".", " ")


def analysis_text(frames: int = 2) -> Column:
    """Message and the first ``frames`` frames with dots as spaces, joined by
    single spaces with NULL parts skipped. Time, level and thread are left out,
    so they never affect clustering."""
    parts = ["message", *FRAMES[:frames]]
    return F.concat_ws(" ", *[split_dotted(p) for p in parts])


def tokenize(col) -> Column:
    """Lower-cased terms split at each ASCII white-space character.

    Leading and inner empty terms stay and trailing ones go, so ``''`` gives
    ``['']`` and an all-white-space text gives no terms. This is the rule of
    MLlib's ``Tokenizer``, written as built-in expressions.
    """
    text = F.lower(_col(col))
    return (
        F.when(text.rlike(f"^{WHITESPACE_CLASS}+$"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(text, f"{WHITESPACE_CLASS}+$", ""), WHITESPACE_CLASS, -1))
    )
