"""Ordered views of the clean claims: global sort, preview, numbering and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxlens.operators import quality
from rxlens.operators.aggregation import sort_rows
from rxlens.operators.ranking import number_rows, rank_by_value
from rxlens.plans.presets import CLEAN_TABLES_SQL

SORT_KEYS = ["presc_state", "presc_city", "presc_id", "drug_name"]
NUMBER_TIE_BREAK = ["tx_count", "presc_id", "drug_name", "presc_full_name"]


def sort_clean_claims(claims: DataFrame) -> DataFrame:
    """All rows in ascending (state, city, prescriber, drug) order, nulls first.

    Spark range-partitions on the sort keys, so the sort is spread over all
    tasks and no single key range has to fit in one.
    """
    return sort_rows(claims, SORT_KEYS)


def preview_rows(claims: DataFrame, n: int = 8) -> DataFrame:
    """The first ``n`` rows ordered by every column (a per-partition top-n, then a merge)."""
    return quality.preview(claims, n)


def number_claims_by_state(claims: DataFrame) -> DataFrame:
    """Rows of each state numbered 1..n by claim count with a fixed tie-break."""
    numbered = number_rows(claims, ["presc_state"], NUMBER_TIE_BREAK)
    return numbered.select("presc_id", "presc_full_name", "presc_state", "drug_name", "tx_count", "rn")


def rank_claims_with_gaps(claims: DataFrame) -> DataFrame:
    """Every row ranked within its state by claim count: 1 + rows with a smaller count."""
    ranked = rank_by_value(claims, ["presc_state"], "tx_count", method="rank")
    return ranked.select("presc_full_name", "presc_state", "tx_count", "rn")


SORT_CLEAN_CLAIMS_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM clean_claims
ORDER BY presc_state COLLATE "C" ASC NULLS FIRST, presc_city COLLATE "C" ASC NULLS FIRST,
         presc_id COLLATE "C" ASC NULLS FIRST, drug_name COLLATE "C" ASC NULLS FIRST
"""

PREVIEW_ROWS_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM clean_claims
ORDER BY presc_id ASC NULLS FIRST, presc_city ASC NULLS FIRST, presc_state ASC NULLS FIRST,
         presc_description ASC NULLS FIRST, drug_name ASC NULLS FIRST, tx_count ASC NULLS FIRST,
         total_day_supply ASC NULLS FIRST, total_drug_cost ASC NULLS FIRST, years_of_exp ASC NULLS FIRST,
         country_name ASC NULLS FIRST, presc_full_name ASC NULLS FIRST
LIMIT 8
"""

NUMBER_CLAIMS_BY_STATE_SQL = CLEAN_TABLES_SQL + """
SELECT presc_id, presc_full_name, presc_state, drug_name, tx_count,
       CAST(row_number() OVER (PARTITION BY presc_state
            ORDER BY tx_count ASC NULLS FIRST, presc_id ASC NULLS FIRST, drug_name ASC NULLS FIRST,
                     presc_full_name ASC NULLS FIRST) AS INTEGER) AS rn
FROM clean_claims
"""

RANK_CLAIMS_WITH_GAPS_SQL = CLEAN_TABLES_SQL + """
SELECT presc_full_name, presc_state, tx_count,
       CAST(rank() OVER (PARTITION BY presc_state ORDER BY tx_count ASC NULLS FIRST) AS INTEGER) AS rn
FROM clean_claims
"""
