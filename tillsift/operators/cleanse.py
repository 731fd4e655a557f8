"""Rule-driven cleansing: parse each row once, then split clean rows from rejected ones.

A feed is described by a `CleansingSpec`. Every operation is a projection or a filter, so it needs
no shuffle and works on both batch and streaming DataFrames. Columns not in the spec, such as
ingestion metadata, are passed through and appear first in the output.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, posexplode, size, when

from tillsift.functions.logic import matching_labels
from tillsift.functions.text import normalize_optional, normalize_required
from tillsift.operators.frames import filter_without_pushdown

REASONS_COLUMN = "rejection_reasons"


@dataclass(frozen=True)
class Field:
    """A string column in a feed.

    `parse` converts the trimmed text to its target type; without it the field stays a string.
    `default` is a SQL expression over the typed fields. A field with a default is optional.
    """

    name: str
    parse: Callable[[Column], Column] | None = None
    default: str | None = None

    @property
    def optional(self) -> bool:
        return self.default is not None

    def normalize(self, raw: Column) -> Column:
        """Return the trimmed text, or null if the value is missing."""
        return normalize_optional(raw) if self.optional else normalize_required(raw)

    def typed(self, text: Column) -> Column:
        """Parse normalized text, returning null if it is missing or unparseable."""
        return self.parse(text) if self.parse else text


@dataclass(frozen=True)
class RejectionRule:
    """A rule that rejects matching rows with a reason code.

    `condition` is a SQL expression over the typed fields, before defaults are applied, and over
    their normalized text as `text_<field>`. A row is not rejected if the condition is null.
    """

    code: str
    condition: str


def reject_if_missing(name: str) -> RejectionRule:
    """Reject rows that have no value for the field."""
    return RejectionRule(f"{name}_missing", f"text_{name} IS NULL")


def unparseable(name: str) -> RejectionRule:
    """Reject rows where the field is present but cannot be parsed."""
    return RejectionRule(
        f"{name}_unparseable", f"text_{name} IS NOT NULL AND {name} IS NULL"
    )


def rejection_reasons(rules: Iterable[RejectionRule]) -> Column:
    """Return an array of violated rule codes, in rule order. It is empty for valid rows."""
    return matching_labels({rule.code: expr(rule.condition) for rule in rules})


def build_missing_flags(names: Iterable[str]) -> list[Column]:
    """Build a `<field>_was_missing` flag per field to distinguish imputed from observed values."""
    return [isnull(f"text_{name}").alias(f"{name}_was_missing") for name in names]


@dataclass(frozen=True)
class CleansingSpec:
    """A feed's fields, rejection rules, and factories for the derived columns of clean rows."""

    fields: tuple[Field, ...]
    rules: tuple[RejectionRule, ...]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def raw_names(self) -> list[str]:
        return [f"raw_{name}" for name in self.names]

    @property
    def defaults(self) -> dict[str, str]:
        return {f.name: f.default for f in self.fields if f.optional}

    @property
    def flag_names(self) -> list[str]:
        return [f"{name}_was_missing" for name in self.defaults]

    @cached_property
    def projections(self) -> tuple[list[Column], list[Column], list[Column]]:
        """The text, typed and validation columns, cached for reuse across micro-batches."""
        text_cols = [
            f.normalize(col(f"raw_{f.name}")).alias(f"text_{f.name}")
            for f in self.fields
        ]
        typed_cols = [f.typed(col(f"text_{f.name}")).alias(f.name) for f in self.fields]
        validation_cols = [
            *build_missing_flags(self.defaults),
            rejection_reasons(self.rules).alias(REASONS_COLUMN),
        ]
        return text_cols, typed_cols, validation_cols

    def carried(self, df: DataFrame) -> list[str]:
        """Return the passthrough columns of `df`, which cleansing neither reads nor adds."""
        spec_cols = {*self.names, *self.raw_names, *self.flag_names, REASONS_COLUMN}
        return [name for name in df.columns if name not in spec_cols]


def validate(df: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Return all rows with `raw_` text, typed values, missing-value flags and rejection reasons."""
    text_cols, typed_cols, validation_cols = spec.projections
    return (
        df.withColumnsRenamed(dict(zip(spec.names, spec.raw_names)))
        .select("*", *text_cols)
        .select("*", *typed_cols)
        .select(*spec.carried(df), *spec.raw_names, *spec.names, *validation_cols)
    )


def is_valid() -> Column:
    """Return a predicate matching validated rows with no rejection reasons."""
    return size(REASONS_COLUMN) == 0


def impute_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each named column using its default SQL expression."""
    return df.withColumns(
        {name: coalesce(name, expr(sql)) for name, sql in defaults.items()}
    )


def complete(validated: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Apply the defaults to the typed values, and add the derived columns."""
    derived_cols = {name: factory() for name, factory in spec.derived.items()}
    return impute_defaults(validated, spec.defaults).withColumns(derived_cols)


def clean_rows(validated: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Return valid rows, trimmed and typed, with defaults, derived columns and flags."""
    clean = complete(filter_without_pushdown(validated, is_valid()), spec)
    return clean.select(
        *spec.carried(validated), *spec.names, *spec.derived, *spec.flag_names
    )


def rejected_rows(validated: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Return invalid rows with their raw text, missing-value flags and all rejection reasons."""
    raw_exprs = [f"raw_{name} AS {name}" for name in spec.names]
    rejected = filter_without_pushdown(validated, ~is_valid())
    return rejected.selectExpr(
        *spec.carried(validated), *raw_exprs, *spec.flag_names, REASONS_COLUMN
    )


def nullify_valid_raw_text(validated: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Set the raw text of valid rows to null.

    Neither the clean nor the rejected output needs it, and it accounts for half the data size.
    """
    is_rejected = ~is_valid()
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in spec.raw_names}
    )


def explode_reasons(df: DataFrame) -> DataFrame:
    """Explode to one row per reason, adding `reason_offset` (zero-based) and `rejection_reason`."""
    # With a bare column, Catalyst would infer a non-empty filter and inline every rule into it.
    reasons = when(~is_valid(), col(REASONS_COLUMN))
    exploded = df.select(
        "*", posexplode(reasons).alias("reason_offset", "rejection_reason")
    )
    return exploded.withColumn("reason_offset", col("reason_offset").cast("long")).drop(
        REASONS_COLUMN
    )
