"""The exposure analysis as one lazily built plan over the six inputs.

:class:`ExposureAnalysis` wires the operators together once, so every report
of a run shares the same definitions of listings, watchlist and flows.
Attributes are DataFrames (logical plans), built on first access; nothing
runs until an action is called on one of them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.operators import cells as C
from flowlens.operators import dimensions as D
from flowlens.operators import exposure as X
from flowlens.operators import matching as M
from flowlens.operators.broadcast import capped_row_counts
from flowlens.sources import TradeTables


def dimensions_fit(tables: TradeTables, max_rows: int) -> bool:
    """True when every side derived from the small inputs has at most ``max_rows`` rows.

    The bounds follow from the joins: aliases are at most three per country
    plus the overrides; a resolved listing joins one alias, so the listed
    countries and flagged listings are at most the listings; watchlist entries
    are at most listings times code-map rows; scopes and bloc labels are at
    most twice the bloc rows. The five inputs are counted in one job, each
    only up to ``max_rows + 1`` rows.
    """
    n = capped_row_counts(
        {
            "countries": tables.countries,
            "listings": tables.listings,
            "code_map": tables.code_map,
            "blocs": tables.blocs,
            "overrides": tables.overrides,
        },
        max_rows,
    )
    bounds = [
        3 * n["countries"] + n["overrides"],
        n["listings"] * n["code_map"],
        2 * n["blocs"],
    ]
    return all(n[t] <= max_rows for t in n) and max(bounds) <= max_rows


class ExposureAnalysis:
    """All intermediate and final tables of one exposure analysis."""

    def __init__(self, tables: TradeTables, config: ExposureConfig = DEFAULT):
        self.tables = tables
        if config.dimensions_fit is None:
            config = replace(config, dimensions_fit=dimensions_fit(tables, config.broadcast_row_limit))
        self.config = config

    def reusing(self, **frames: DataFrame) -> "ExposureAnalysis":
        """A copy in which the named tables are given, e.g. checkpointed ones.

        Tables built from them afterwards use the given DataFrames instead of
        recomputing them.
        """
        other = ExposureAnalysis(self.tables, self.config)
        for name, df in frames.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"no table named {name!r}")
            other.__dict__[name] = df
        return other

    # Dimensions -----------------------------------------------------------

    @cached_property
    def country_aliases(self) -> DataFrame:
        return D.country_aliases(self.tables.countries)

    @cached_property
    def alias_lookup(self) -> DataFrame:
        return D.country_alias_lookup(self.tables.countries, self.tables.overrides)

    @cached_property
    def flagged(self) -> DataFrame:
        return D.flagged_listings(self.tables.listings, self.config)

    @cached_property
    def resolved(self) -> DataFrame:
        return D.resolved_listings(
            self.tables.listings, self.tables.countries, self.tables.overrides, self.config
        )

    @cached_property
    def unresolved(self) -> DataFrame:
        return D.unresolved_countries(self.resolved)

    @cached_property
    def clean_map(self) -> DataFrame:
        return D.clean_code_map(self.tables.code_map)

    @cached_property
    def codes_per_good(self) -> DataFrame:
        return D.codes_per_good(self.clean_map)

    @cached_property
    def entries(self) -> DataFrame:
        """Watchlist entries with repeats, for the matched-flows report."""
        return D.watchlist_entries(self.resolved, self.clean_map, self.config)

    @cached_property
    def watchlist(self) -> DataFrame:
        """Distinct watchlist entries, for exposure."""
        return D.watchlist(self.entries)

    @cached_property
    def scope(self) -> DataFrame:
        return D.importer_scope(self.tables.blocs, self.config)

    @cached_property
    def eu_members(self) -> DataFrame:
        return D.bloc_iso3(self.tables.blocs, self.config.eu_bloc)

    @cached_property
    def efta_members(self) -> DataFrame:
        return D.bloc_iso3(self.tables.blocs, self.config.efta_bloc)

    @cached_property
    def listed_countries(self) -> DataFrame:
        return (
            self.resolved.filter(F.col("country_iso3").isNotNull())
            .select(F.col("country_iso3").alias("iso3"))
            .distinct()
        )

    # Trade ------------------------------------------------------------------

    @cached_property
    def year_flows(self) -> DataFrame:
        return M.trade_year_flows(self.tables.trade, self.config)

    @cached_property
    def flows(self) -> DataFrame:
        """Flows of the year with both parties known."""
        return M.flows_with_parties(self.tables.trade, self.tables.countries, self.config)

    @cached_property
    def touching_listed(self) -> DataFrame:
        return M.flows_touching(self.flows, self.listed_countries, self.config)

    @cached_property
    def scoped(self) -> DataFrame:
        """Flows of the year into EU or EFTA importers."""
        return M.scope_importers(self.flows, self.scope, self.config)

    @cached_property
    def prefix_matches(self) -> DataFrame:
        """Pairs of a scoped flow and a matching distinct watchlist entry."""
        return M.prefix_join(self.scoped, self.watchlist, self.config).select(
            *M.PARTY_COLUMNS, "good", "hs_code"
        )

    @cached_property
    def matches(self) -> DataFrame:
        """Flows of the year, any importer, paired with matching entries (repeats kept), in no order."""
        return M.matched_rows(M.prefix_join(self.flows, self.entries, self.config))

    @cached_property
    def matched_flows(self) -> DataFrame:
        """:attr:`matches` in report order.

        A global sort reads its input twice, first to find the ranges. Jobs
        that write the report therefore checkpoint the matches before sorting.
        """
        return self.matches.orderBy(
            "matched_country_iso3", "match_side", "good", "hs_code", "t", "i", "j", "k"
        )

    # Exposure ---------------------------------------------------------------

    @cached_property
    def exposure(self) -> DataFrame:
        return X.aggregate_exposure(self.prefix_matches, self.efta_members, self.config)

    @cached_property
    def importer_summary(self) -> DataFrame:
        return X.importer_summary(self.exposure)

    @cached_property
    def importer_totals(self) -> DataFrame:
        return X.sum_by(self.exposure, "importer_iso3").select(
            "importer_iso3",
            F.col(X.VALUE).alias("total_value_usd"),
            F.col(X.WEIGHT).alias("total_weight_metric_tons"),
        )

    @cached_property
    def importer_good_totals(self) -> DataFrame:
        return X.sum_by(self.exposure, "importer_iso3", "good")

    @cached_property
    def eu_bloc(self) -> DataFrame:
        # With parity on, the EU label covers every in-scope importer.
        members = None if self.config.parity else self.eu_members
        return X.bloc_exposure(self.exposure, members, self.config.eu_label, self.config)

    @cached_property
    def wide_bloc(self) -> DataFrame:
        return X.bloc_exposure(self.exposure, None, self.config.wide_label, self.config)

    @cached_property
    def bloc_labels(self) -> DataFrame:
        """(importer_iso3, bloc): the EU label for EU members (every in-scope
        importer with parity on) and the wide label for every in-scope importer."""
        scope = self.scope.select(F.col("iso3").alias("importer_iso3"))
        eu = scope if self.config.parity else self.eu_members.select(F.col("iso3").alias("importer_iso3"))
        return (
            eu.withColumn("bloc", F.lit(self.config.eu_label))
            .unionByName(scope.withColumn("bloc", F.lit(self.config.wide_label)))
            .distinct()
        )

    @cached_property
    def eu_summary(self) -> DataFrame:
        return X.bloc_summary(self.eu_bloc, self.config.eu_label)

    @cached_property
    def wide_summary(self) -> DataFrame:
        return X.bloc_summary(self.wide_bloc, self.config.wide_label)

    @cached_property
    def eu_top_products(self) -> DataFrame:
        return X.top_products(self.eu_bloc, self.config.top_n)

    @cached_property
    def wide_top_products(self) -> DataFrame:
        return X.top_products(self.wide_bloc, self.config.top_n)

    # Flows counted once -------------------------------------------------------

    @cached_property
    def scoped_cells(self) -> DataFrame:
        return C.flow_cells(self.scoped)

    @cached_property
    def scoped_cells_with_entries(self) -> DataFrame:
        return C.cells_with_entries(self.scoped_cells, self.watchlist, self.config)

    @cached_property
    def matched_cells(self) -> DataFrame:
        return self.scoped_cells_with_entries.filter(F.col("entries") > 0)

    def reports(self) -> dict[str, DataFrame]:
        """The nine written reports, by report name."""
        return {
            "matched_flows": self.matched_flows,
            "exposure_by_origin": self.exposure,
            "importer_summary": self.importer_summary,
            "eu_bloc_exposure": self.eu_bloc,
            "eu_bloc_summary": self.eu_summary,
            "eu_bloc_top_products": self.eu_top_products,
            "eea_bloc_exposure": self.wide_bloc,
            "eea_bloc_summary": self.wide_summary,
            "eea_bloc_top_products": self.wide_top_products,
        }
