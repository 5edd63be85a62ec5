"""One-hot encode categorical columns, dropping the first level of each."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    when,
)

from tallyfold.operators.reshape import unpivot_columns

# Up to this many levels, direct comparisons are cheaper than a map lookup and array concatenation.
COMPARED_LEVELS = 48


@dataclass(frozen=True)
class OneHotEncoding:
    """Feature array layout: the numeric columns, then one indicator per retained level."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> OneHotEncoding:
        """Collect the levels of all categorical columns in one scan, sorted by code point."""
        pairs = sorted(
            unpivot_columns(df, categorical_cols, "string")
            .dropna()
            .distinct()
            .collect()
        )
        levels = {
            name: [level for column, level in pairs if column == name]
            for name in categorical_cols
        }
        return cls(
            list(numeric_cols), {name: values[1:] for name, values in levels.items()}
        )

    @property
    def feature_names(self) -> list[str]:
        """The names of the features in array order, like ``contract_Two year``."""
        return [*self.numeric, *[f"{name}_{level}" for name, level in self._indicators]]

    def positions(self, column: str) -> list[int]:
        """Return the feature array indices of a categorical column's indicators."""
        indexed = enumerate(self._indicators, start=len(self.numeric))
        return [position for position, (name, _) in indexed if name == column]

    def features(self, fill_value: float | None = None) -> Column:
        """Build the feature array, replacing null numeric values with ``fill_value``.

        Null or unseen levels encode as all zeros. The expression stays small at high cardinality.
        """
        numeric_cols = [coalesce(name, lit(fill_value)) for name in self.numeric]
        if len(self._indicators) <= COMPARED_LEVELS:
            one_hot = [
                col(name).cast("string").eqNullSafe(level)
                for name, level in self._indicators
            ]
            return array(
                *numeric_cols, *[flag.cast("double") for flag in one_hot]
            ).cast("array<double>")
        arrays = [array(*numeric_cols).cast("array<double>")]
        for name, levels in self.levels.items():
            index = self._place(name)
            one_hot = concat(_zeros(index), lit([1.0]), _zeros(len(levels) - 1 - index))
            arrays.append(coalesce(one_hot, _zeros(lit(len(levels)))))
        return concat(*arrays)

    def active_levels(self) -> Column:
        """Return an array column with the names of the indicators that are set to 1."""
        names = [
            when(self._place(name).isNotNull(), concat(lit(f"{name}_"), name))
            for name in self.levels
        ]
        return array_compact(array(*names).cast("array<string>"))

    def _place(self, column: str) -> Column:
        """Look up each row's level index for a categorical column in a single constant map."""
        index_json = json.dumps(
            {level: index for index, level in enumerate(self.levels[column])}
        )
        return from_json(lit(index_json), "map<string, int>")[
            col(column).cast("string")
        ]

    @property
    def _indicators(self) -> list[tuple[str, str]]:
        return [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]


def _zeros(count: Column) -> Column:
    return array_repeat(lit(0.0), count)
