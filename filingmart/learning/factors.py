"""Multiplicative rating models: a baseline times one factor for each term, such as coverage or vehicle model.

The number of vehicle models grows with the data, so a model is stored as a table and applied with joins rather than
held in one process as a coefficient vector.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays

from filingmart.operators.joins import lookup_join, union_all
from filingmart.runtime.scratch import materialize
from filingmart.sources.warehouse import Warehouse

Term = tuple[str, ...]


@dataclass(frozen=True)
class FactorModel:
    """A factor model whose ``table`` has one ``factor`` row per ``term`` and level combination, and per constant."""

    terms: Sequence[Term]
    table: DataFrame

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        terms: Sequence[Term],
        prior: float,
        constants: Mapping[str, float],
    ) -> Self:
        """Fit the terms sequentially, each on the remaining ratio of ``actual`` to ``expected`` in ``cells``.

        ``prior`` is added to both sides of the ratio. This credibility weighting keeps each factor positive, and close
        to 1 for levels with little experience. ``constants`` are stored along with the factors.
        """
        model_dfs = [
            cells.sparkSession.range(1).select(
                explode(_to_map_literal(constants)).alias("constant", "factor")
            )
        ]
        for term in terms:
            factor = ((F.sum("actual") + prior) / (F.sum("expected") + prior)).alias(
                "factor"
            )
            factors_df = materialize(cells.groupBy(*term).agg(factor))
            cells = _apply_factor(cells, factors_df, term, "expected")
            model_dfs.append(factors_df.withColumn("term", lit(",".join(term))))
        return cls(terms, union_all(model_dfs))

    @classmethod
    def load(cls, warehouse: Warehouse, table_name: str, terms: Sequence[Term]) -> Self:
        """Load a saved model from the warehouse."""
        return cls(terms, warehouse.read(table_name))

    def save(self, warehouse: Warehouse, table_name: str) -> None:
        """Save the model as a single table, replacing any existing contents."""
        warehouse.table(table_name).replace(self.table)

    def constants(self) -> dict[str, float]:
        """Collect the named constants used to compute the baseline."""
        return dict(
            self.table.filter("constant IS NOT NULL")
            .select("constant", "factor")
            .collect()
        )

    def predict(self, df: DataFrame, baseline: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` as ``baseline`` times each row's factors. Unseen levels default to a factor of 1."""
        df = df.withColumn(output_col, baseline)
        for term in self.terms:
            df = _apply_factor(
                df,
                self.table.filter(col("term") == ",".join(term)).select(
                    *term, "factor"
                ),
                term,
                output_col,
            )
        return df


def _apply_factor(
    df: DataFrame, factors_df: DataFrame, term: Term, target_col: str
) -> DataFrame:
    return (
        lookup_join(df, factors_df, term)
        .withColumn(target_col, expr(f"{target_col} * coalesce(factor, 1d)"))
        .drop("factor")
    )


def _to_map_literal(constants: Mapping[str, float]) -> Column:
    return map_from_arrays(
        lit(list(constants)), lit([float(value) for value in constants.values()])
    )
