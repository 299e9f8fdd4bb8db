"""The build graph: every model of one build, wired from the input tables.

`PriceBuild` is a lazy DataFrame graph.  Each model is created on first use
and then shared.  The models many others read (the release catalog, the
staged panels, the basket, the share mart and the inputs of several
summaries) are materialized, as a warehouse materializes its staging tables:
by default they are written once as Parquet tables in the cluster's shared
checkpoint folder (`ModelStore`) and read back, which keeps every plan small,
cuts lineage so a lost executor never forces a rebuild from raw bodies, and
lets later builds over the same inputs reuse them.  `materialize="persist"`
caches them in executor memory instead (interactive use on small inputs),
and `"none"` leaves the whole graph lazy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricechain.operators import chain, conform, diff, history, places, proofs, quality, review, revisions, seasonal, sketches, staging, summaries, timeseries
from pricechain.sources import landing, releases
from pricechain.sources.bodies import parse_partitions, raw_cells
from pricechain.sources.marts import MART_ORDER, sort_columns
from pricechain.sources.models import ModelStore
from pricechain.sources.panels import ReleasePanels
from pricechain.sources.tables import RAW_TABLES, REFERENCE_TABLES, Tables

#: How shared models are materialized: written tables, cached, or left lazy.
MATERIALIZE_MODES = ("table", "persist", "none")


class PriceBuild:
    """All models of one build over the input tables under `root`."""

    def __init__(self, spark: SparkSession, root: str, tables: Tables | None = None,
                 as_of: dt.date | None = None, materialize: str = "table", store: ModelStore | None = None,
                 lake: str | None = None, before: dt.date | None = None):
        if materialize not in MATERIALIZE_MODES:
            raise ValueError(f"materialize must be one of {MATERIALIZE_MODES}")
        self.spark = spark
        self.root = root
        self.t = tables or Tables(spark, root)
        #: The run date freshness is judged against; None means today.
        self.as_of = as_of
        self.materialize = materialize
        self._store = store
        #: With a lake, releases come from its landed store: the catalog then
        #: reads release metadata only, never the bodies, and only kept bodies
        #: are fetched.  Without one, they are derived from the payload table.
        self.lake = lake if lake and landing.read_landed(spark, lake) is not None else None
        #: With a day, the build knows only the releases of earlier days.
        self.before = before

    @cached_property
    def store(self) -> ModelStore:
        if self._store:
            return self._store
        inputs = {name: f"{self.t.root}/{name}.parquet" for name in (*RAW_TABLES, *REFERENCE_TABLES)}
        if self.lake:
            inputs |= dict.fromkeys(RAW_TABLES, landing.landed_path(self.lake))
        return ModelStore(self.spark, inputs, MODEL_TABLES, variant=str(self.before or ""))

    @cached_property
    def payload_bodies(self) -> DataFrame:
        """Where release bodies are read from: the landed store, or the payload table."""
        if self.lake:
            return landing.read_landed(self.spark, self.lake, with_content=True).select("payload_id", "content")
        return self.t.release_payloads

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a model that several others read.

        `build` makes the model's plan; it is not even called when the model
        store already holds the table. Marts are written in their reading order.
        """
        if self.materialize == "table":
            order = MART_ORDER.get("growth_since_2018" if name == "growth_since_base" else name)
            return self.store.materialize(name, (lambda: build().orderBy(*sort_columns(order))) if order else build)
        if self.materialize == "persist":
            return build().persist(StorageLevel.MEMORY_AND_DISK)
        return build()

    # -- releases ---------------------------------------------------------
    @cached_property
    def validated(self) -> DataFrame:
        return releases.validate_payloads(self.t.release_payloads, self.t.source_tables)

    @cached_property
    def landed(self) -> DataFrame:
        if self.lake:
            landed = landing.read_landed(self.spark, self.lake)
        else:
            judged = ReleasePanels(self.spark, self.root).judged(self.t.release_payloads, self.t.source_tables)
            landed = releases.landed_releases(self.t.table_listing, self.t.release_payloads, self.t.source_tables, judged)
        return landed.where(F.to_date("released_at") < F.lit(self.before)) if self.before else landed

    @cached_property
    def new_releases(self) -> DataFrame:
        return releases.new_releases(self.t.table_listing, self.t.release_payloads, self.t.source_tables)

    @cached_property
    def catalog(self) -> DataFrame:
        """The release catalog: one row per landed release, kept small and cached."""
        catalog = self.keep("catalog", lambda: releases.snapshot_catalog(self.landed, self.t.source_tables))
        return releases.require_snapshots(catalog)

    # -- staging ----------------------------------------------------------
    def panel(self, kind: str, every: bool = False) -> DataFrame:
        """The cells of the kept releases of a kind, or of `every` release, with their payload and rank. Bodies seen before aren't parsed again."""
        return self._parsed(kind, F.lit(every) | F.col("kept"))

    def _parsed(self, kind: str, releases: Column) -> DataFrame:
        wanted = self.catalog.where((F.col("kind") == kind) & releases)
        return ReleasePanels(self.spark, self.lake or self.root).read(kind, wanted, self.payload_bodies)

    def _staged(self, kind: str, stage: Callable[..., DataFrame], columns: list[str]) -> DataFrame:
        if self.materialize == "table":
            return self.panel(kind).select(*columns)
        return self.keep(f"stage_{kind}", lambda: stage(self.payload_bodies, self.catalog))

    @cached_property
    def stage_retail(self) -> DataFrame:
        return self._staged("retail", staging.stage_retail, staging.RETAIL_COLUMNS)

    @cached_property
    def stage_farmgate(self) -> DataFrame:
        return self._staged("farmgate", staging.stage_farmgate, staging.FARMGATE_COLUMNS)

    @cached_property
    def stage_wholesale(self) -> DataFrame:
        return self._staged("wholesale", staging.stage_wholesale, staging.WHOLESALE_COLUMNS)

    @cached_property
    def stage_cpi(self) -> DataFrame:
        return self._staged("cpi", staging.stage_cpi, staging.CPI_COLUMNS)

    def newest(self, kind: str) -> DataFrame:
        """The staged panel for models that use each table's newest release alone: the one before it isn't parsed for them."""
        if self.materialize == "table":
            return self._parsed(kind, F.col("snapshot_rank") == 1)
        return getattr(self, f"stage_{kind}")

    # -- conforming -------------------------------------------------------
    @cached_property
    def conform_retail(self) -> DataFrame:
        """Not stored: it has as many rows as the panel, and most models read those of few places or items."""
        return conform.conform_retail(self.newest("retail"), self.t.geolocations, self.t.source_tables)

    @cached_property
    def basket_prices(self) -> DataFrame:
        """Not stored: most models read the prices alone, and the comparisons, which need shuffles, then drop out of their plans."""
        return conform.basket_prices(self.conform_retail, self.t.staples, self.t.geolocations)

    @cached_property
    def farm_item_prices(self) -> DataFrame:
        return conform.farm_item_prices(self.newest("farmgate"), self.t.farm_items, self.t.geo_labels)

    @cached_property
    def farm_equivalent_prices(self) -> DataFrame:
        return self.keep("farm_equivalent_prices", lambda: conform.apply_exclusions(self.farm_item_prices, self.t.exclusions))

    @cached_property
    def exclusion_audit(self) -> DataFrame:
        return conform.exclusion_audit(self.farm_item_prices, self.t.exclusions)

    @cached_property
    def wholesale_item_prices(self) -> DataFrame:
        return self.keep("wholesale_item_prices", lambda: conform.wholesale_item_prices(self.newest("wholesale"), self.t.wholesale_items,
                                                       self.t.geo_labels))

    # -- chain marts ------------------------------------------------------
    @cached_property
    def farmer_share_monthly(self) -> DataFrame:
        return self.keep("farmer_share_monthly", lambda: chain.farmer_share_monthly(self.farm_equivalent_prices, self.basket_prices,
                                                    self.wholesale_item_prices))

    @cached_property
    def change_only_monthly(self) -> DataFrame:
        return self.keep("change_only_monthly", lambda: chain.change_only_monthly(self.newest("farmgate"), self.t.change_only_items,
                                                   self.basket_prices))

    @cached_property
    def windows(self) -> dict:
        """Base-year and trailing windows as dates: one small aggregate per build."""
        return chain.window_values(self.farmer_share_monthly)

    @cached_property
    def cpi_changes(self) -> DataFrame:
        return chain.index_changes(self.stage_cpi, self.windows)

    @cached_property
    def real_prices(self) -> DataFrame:
        return chain.real_prices(self.farmer_share_monthly, self.stage_cpi)

    @cached_property
    def price_moves(self) -> DataFrame:
        return chain.price_moves(self.real_prices)

    @cached_property
    def pass_through(self) -> DataFrame:
        return self.keep("pass_through", lambda: chain.pass_through(self.price_moves))

    @cached_property
    def margin_parts(self) -> DataFrame:
        return chain.margin_parts(self.farmer_share_monthly, self.windows)

    @cached_property
    def food_verdicts(self) -> DataFrame:
        return self.keep("food_verdicts", lambda: chain.food_verdicts(self.farmer_share_monthly, self.stage_cpi, window=self.windows,
                                             moves=self.pass_through))

    @cached_property
    def price_changes_yearly(self) -> DataFrame:
        return self.keep("price_changes_yearly", lambda: chain.price_changes_yearly(self.farmer_share_monthly, self.change_only_monthly))

    @cached_property
    def growth_since_base(self) -> DataFrame:
        return self.keep("growth_since_base", lambda: chain.growth_since_base(self.farmer_share_monthly, self.change_only_monthly,
                                                 self.stage_cpi, window=self.windows))

    # -- seasonality ------------------------------------------------------
    @cached_property
    def seasonal_index(self) -> DataFrame:
        return self.keep("seasonal_index", lambda: seasonal.seasonal_index(self.basket_prices))

    @cached_property
    def seasonal_band(self) -> DataFrame:
        return seasonal.seasonal_band(self.seasonal_index)

    @cached_property
    def approx_seasonal_band(self) -> DataFrame:
        return seasonal.approx_seasonal_band(self.seasonal_index)

    @cached_property
    def trailing_level(self) -> DataFrame:
        return seasonal.trailing_level(self.basket_prices)

    @cached_property
    def seasonal_baseline(self) -> DataFrame:
        return self.keep("seasonal_baseline", lambda: seasonal.seasonal_baseline(self.seasonal_band, self.trailing_level, self.basket_prices))

    @cached_property
    def usual_year(self) -> DataFrame:
        return seasonal.usual_year(self.seasonal_baseline)

    @cached_property
    def season_reading(self) -> DataFrame:
        return seasonal.season_reading(self.seasonal_baseline)

    # -- summaries --------------------------------------------------------
    @cached_property
    def rebase_series(self) -> DataFrame:
        return timeseries.rebase_series(self.farmer_share_monthly)

    @cached_property
    def latest_split(self) -> DataFrame:
        return self.keep("latest_split", lambda: summaries.latest_split(self.farmer_share_monthly))

    @cached_property
    def typical_split(self) -> DataFrame:
        return summaries.typical_split(self.latest_split)

    @cached_property
    def rounded_split(self) -> DataFrame:
        return self.keep("rounded_split", lambda: summaries.rounded_split(self.typical_split))

    @cached_property
    def median_parts(self) -> DataFrame:
        return summaries.median_parts(self.food_verdicts)

    @cached_property
    def price_lines(self) -> DataFrame:
        return summaries.price_lines(self.farmer_share_monthly)

    @cached_property
    def episode_trough(self) -> DataFrame:
        return summaries.episode_trough(self.farmer_share_monthly)

    @cached_property
    def growth_lead(self) -> DataFrame:
        return self.keep("growth_lead", lambda: summaries.growth_lead(self.growth_since_base))

    @cached_property
    def move_asymmetry(self) -> DataFrame:
        return self.keep("move_asymmetry", lambda: summaries.move_asymmetry(self.food_verdicts))

    @cached_property
    def basket_choices(self) -> DataFrame:
        return self.keep("basket_choices", lambda: summaries.basket_choices(self.farmer_share_monthly))

    @cached_property
    def basket_receipts(self) -> DataFrame:
        return self.keep("basket_receipts", lambda: summaries.basket_receipts(self.farmer_share_monthly, self.basket_choices))

    @cached_property
    def basket_periods(self) -> DataFrame:
        return summaries.basket_periods(self.basket_receipts)

    @cached_property
    def newest_move(self) -> DataFrame:
        return summaries.newest_move(self.farmer_share_monthly)

    @cached_property
    def share_vs_typical(self) -> DataFrame:
        return summaries.share_vs_typical(self.latest_split, self.rounded_split)

    @cached_property
    def headline_summary(self) -> DataFrame:
        return summaries.headline_summary(self.episode_trough, self.rounded_split, self.median_parts,
                                          self.move_asymmetry, self.latest_split, self.growth_lead)

    @cached_property
    def claims_for_items(self) -> DataFrame:
        return summaries.claims_for_items(self.t.staples, self.t.claims)

    @cached_property
    def fines_total(self) -> DataFrame:
        return summaries.fines_total(self.t.claims)

    @cached_property
    def release_watermark(self) -> DataFrame:
        return summaries.release_watermark(self.farmer_share_monthly)

    @cached_property
    def release_revisions(self) -> DataFrame:
        return revisions.release_revisions(self.stage_retail, self.stage_farmgate, self.stage_wholesale)

    def _item_prices(self, every: bool, carry: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Farm, basket and wholesale prices that say where they were read from: of the newest releases, or of `every` one."""
        retail, farm, wholesale = (self.panel(kind, every) for kind in ("retail", "farmgate", "wholesale"))
        if every:
            retail, farm, wholesale = (panel.withColumn("snapshot_rank", F.lit(1)) for panel in (retail, farm, wholesale))
        store = conform.conform_retail(retail, self.t.geolocations, self.t.source_tables, carry).join(self.t.staples.select("commodity", "staple"), "commodity")
        sold = conform.apply_exclusions(conform.farm_item_prices(farm, self.t.farm_items, self.t.geo_labels, carry), self.t.exclusions)
        return sold, store, conform.wholesale_item_prices(wholesale, self.t.wholesale_items, self.t.geo_labels, carry)

    @cached_property
    def release_lineage(self) -> DataFrame:
        return history.release_lineage(self.farmer_share_monthly, *self._item_prices(False, ("payload_id",)))

    @cached_property
    def verdict_history(self) -> DataFrame:
        farm, store, _ = self._item_prices(True, ("table_id", "updated"))
        farm = self.store.materialize("farm_prices_by_release", lambda: farm)
        store = self.store.materialize("basket_prices_by_release", lambda: store)
        return history.verdict_history(self.catalog, farm, store, self.panel("cpi", every=True))

    @cached_property
    def price_revision_history(self) -> DataFrame:
        places = self.t.geolocations.select(F.lower("geolocation").alias("_label"), "geo_code")
        labels = self.t.geo_labels.select(F.col("label").alias("geo_label"), "geo_code")
        retail = self.panel("retail", every=True).withColumn("_label", F.lower("geolocation"))
        published = self.catalog.agg(F.sum("n_bytes")).first()[0] or 0
        return revisions.price_revision_history([
            retail.join(places, "_label"),
            self.panel("farmgate", every=True).join(labels, "geo_label"),
            self.panel("wholesale", every=True).join(labels, "geo_label"),
        ], self.catalog, parse_partitions(self.spark, published))

    @cached_property
    def raw_cells(self) -> DataFrame:
        # The list of releases goes to the bodies, which are the bulk of all data and stay where they are.
        releases = F.broadcast(self.landed.select("payload_id", "table_id", "updated"))
        return raw_cells(self.payload_bodies.select("payload_id", "content").join(releases, "payload_id"))

    # -- checks -----------------------------------------------------------
    def check(self, name: str) -> DataFrame:
        """A data check or reconciliation by name; see `CHECKS`."""
        return getattr(self, name)

    @cached_property
    def retail_counts(self) -> DataFrame:
        return self.keep("retail_counts", lambda: quality.retail_counts(self.stage_retail))

    @cached_property
    def check_unique_keys(self) -> DataFrame:
        # Stored, so that Spark knows how few series are left to count month by month: none, as a rule.
        staged = self.keep("doubtful_retail_series", lambda: quality.doubtful_series(self.stage_retail, ["table_id", "snapshot_rank", "geolocation", "commodity"]))
        basket = self.keep("doubtful_basket_series", lambda: quality.doubtful_series(self.basket_prices, ["geo_code", "staple"]))
        return quality.check_unique_keys(quality.of_series(self.stage_retail, staged), quality.of_series(self.basket_prices, basket), self.farmer_share_monthly)

    @cached_property
    def check_required_fields(self) -> DataFrame:
        return quality.check_required_fields(self.retail_counts, self.conform_retail, self.farmer_share_monthly)

    @cached_property
    def check_accepted_values(self) -> DataFrame:
        return quality.check_accepted(self.t.geolocations, self.t.staples, self.retail_counts)

    @cached_property
    def check_unmapped_labels(self) -> DataFrame:
        return quality.check_unmapped_labels(self.retail_counts, self.stage_farmgate, self.stage_wholesale,
                                             self.t.geolocations, self.t.geo_labels, self.t.farm_items,
                                             self.t.wholesale_items)

    @cached_property
    def check_expected_present(self) -> DataFrame:
        return quality.check_expected_present(self.t.source_tables, self.retail_counts, self.stage_farmgate,
                                              self.stage_wholesale, self.stage_cpi, self.t.farm_items)

    @cached_property
    def check_geography_complete(self) -> DataFrame:
        return quality.check_geography_complete(self.t.source_tables, self.t.geolocations, self.retail_counts)

    @cached_property
    def check_basket_complete(self) -> DataFrame:
        return quality.check_basket_complete(self.conform_retail, self.t.staples, self.basket_prices)

    @cached_property
    def check_cpi_groups(self) -> DataFrame:
        return quality.check_cpi_groups(self.stage_cpi)

    @cached_property
    def check_positive_prices(self) -> DataFrame:
        return quality.check_positive_prices(self.conform_retail, self.food_verdicts)

    @cached_property
    def check_share_above_one(self) -> DataFrame:
        return quality.check_share_above_one(self.farmer_share_monthly)

    @cached_property
    def check_fill_drop(self) -> DataFrame:
        return quality.check_fill_drop(self.retail_counts)

    @cached_property
    def check_spot_values(self) -> DataFrame:
        return quality.check_spot_values(self.t.spot_checks, self.conform_retail, self.stage_farmgate,
                                         self.stage_wholesale, self.stage_cpi, self.t.geo_labels,
                                         self.t.geolocations)

    @cached_property
    def reconcile_farmer_share(self) -> DataFrame:
        farm = quality.staged_farm(self.stage_farmgate, self.t.farm_items, self.t.geo_labels, self.t.exclusions)
        store = quality.staged_store(self.stage_retail, self.t.staples, self.t.geolocations)
        return quality.reconcile_farmer_share(self.farmer_share_monthly, farm, store)

    @cached_property
    def reconcile_pass_through(self) -> DataFrame:
        expected = quality.expected_pass_through(self.farmer_share_monthly, self.stage_cpi)
        return quality.reconcile_pass_through(self.food_verdicts, expected)

    @cached_property
    def check_split_adds_up(self) -> DataFrame:
        return quality.check_split_adds_up(self.farmer_share_monthly, self.wholesale_item_prices)

    @cached_property
    def check_seasonal(self) -> DataFrame:
        return quality.check_seasonal(self.seasonal_index, self.seasonal_baseline)

    @cached_property
    def check_price_jumps(self) -> DataFrame:
        return quality.check_price_jumps(self.conform_retail)

    @cached_property
    def check_freshness(self) -> DataFrame:
        return quality.check_freshness(self.conform_retail, self.as_of)

    @cached_property
    def reconcile_growth(self) -> DataFrame:
        expected = quality.expected_growth(self.farmer_share_monthly, self.change_only_monthly, self.stage_cpi,
                                           window=self.windows)
        return quality.reconcile_growth(self.growth_since_base, expected)

    @cached_property
    def reconcile_price_changes(self) -> DataFrame:
        expected = quality.expected_price_changes(self.farmer_share_monthly, self.change_only_monthly)
        return quality.reconcile_price_changes(self.price_changes_yearly, expected)

    @cached_property
    def verdict_recomputation(self) -> DataFrame:
        return proofs.verdict_recomputation(self.farmer_share_monthly, self.stage_cpi, self.food_verdicts)

    @cached_property
    def basket_change_recomputation(self) -> DataFrame:
        return proofs.basket_change_recomputation(self.conform_retail, self.t.staples, self.basket_prices)

    @cached_property
    def orphan_references(self) -> DataFrame:
        t = self.t
        return proofs.orphan_references(t.staples, t.farm_items, t.wholesale_items, t.change_only_items, t.exclusions, t.geo_labels,
                                        t.geolocations, t.source_tables, self.conform_retail, self.stage_retail)

    @cached_property
    def publication_diff(self) -> DataFrame:
        """What the newest release day changes in the marts. The build without that day reads the same parsed releases."""
        newest = self.catalog.agg(F.to_date(F.max("released_at"))).first()[0]
        earlier = PriceBuild(self.spark, self.root, tables=self.t, as_of=self.as_of, materialize=self.materialize, lake=self.lake, before=newest)
        if earlier.landed.isEmpty():
            return self.spark.createDataFrame([], f"mart string, {diff.CHANGES}")
        before, parts = earlier.marts(), []
        for name, after in self.marts().items():
            job, key, by = MART_KEYS[name]
            parts.append(diff.table_changes(before[name], after, key, by).select(F.lit(job).alias("mart"), "*"))
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def declared_rules_audit(self) -> DataFrame:
        t = self.t
        return review.broken_rules({
            "build_food_verdicts": self.food_verdicts, "build_growth_since_base": self.growth_since_base,
            "build_price_changes_yearly": self.price_changes_yearly, "build_change_only_monthly": self.change_only_monthly,
            "conform_retail": self.conform_retail, "staples": t.staples, "farm_items": t.farm_items, "wholesale_items": t.wholesale_items,
            "change_only_items": t.change_only_items, "geo_labels": t.geo_labels, "claims": t.claims})

    @cached_property
    def squeeze_episodes(self) -> DataFrame:
        return review.squeeze_episodes(self.farmer_share_monthly)

    @cached_property
    def store_price_lag(self) -> DataFrame:
        return timeseries.store_price_lag(self.farm_equivalent_prices, self.basket_prices)

    @cached_property
    def regional_price_spread(self) -> DataFrame:
        return places.regional_price_spread(self.conform_retail, self.t.geolocations)

    @cached_property
    def yearly_price_spread(self) -> DataFrame:
        newest = self.catalog.where("kind = 'retail' and kept and snapshot_rank = 1")
        monthly = ReleasePanels(self.spark, self.lake or self.root).price_sketches(newest, self.payload_bodies)
        return sketches.merged_spread(monthly, ["commodity", F.year("month").alias("year")])

    @cached_property
    def exclusion_review(self) -> DataFrame:
        return review.exclusion_review(self.farm_item_prices, self.basket_prices, self.t.exclusions)

    @cached_property
    def index_rebased_growth(self) -> DataFrame:
        return proofs.index_rebased_growth(self.growth_since_base, self.stage_cpi)

    @cached_property
    def quality_gate(self) -> DataFrame:
        return quality.quality_gate({name: self.check(name) for name in CHECKS})

    # -- marts ------------------------------------------------------------
    def marts(self) -> dict[str, DataFrame]:
        """The six published marts by name."""
        return {
            "farmer_share_monthly": self.farmer_share_monthly,
            "food_verdicts": self.food_verdicts,
            "price_changes_yearly": self.price_changes_yearly,
            "growth_since_2018": self.growth_since_base,
            "change_only_monthly": self.change_only_monthly,
            "seasonal_baseline": self.seasonal_baseline,
        }


_RELEASES = (*RAW_TABLES, "source_tables")
_STORE = (*_RELEASES, "geolocations", "staples")
_FARM = (*_RELEASES, "farm_items", "geo_labels", "exclusions")
_WHOLESALE = (*_RELEASES, "wholesale_items", "geo_labels")
_SHARES = tuple(dict.fromkeys((*_STORE, *_FARM, *_WHOLESALE)))
_ALL_PRICES = (*_SHARES, "change_only_items")

#: The input tables that each stored model depends on. A model is built again when one of them changes.
MODEL_TABLES: dict[str, tuple[str, ...]] = {
    "catalog": _RELEASES,
    **dict.fromkeys(("retail_counts", "doubtful_retail_series"), _RELEASES),
    **dict.fromkeys(("seasonal_index", "seasonal_baseline", "doubtful_basket_series"), _STORE),
    "basket_prices_by_release": _STORE,
    "farm_equivalent_prices": _FARM,
    "farm_prices_by_release": _FARM,
    "wholesale_item_prices": _WHOLESALE,
    **dict.fromkeys(("farmer_share_monthly", "pass_through", "food_verdicts", "latest_split", "rounded_split", "move_asymmetry",
                     "basket_choices", "basket_receipts"), _SHARES),
    **dict.fromkeys(("change_only_monthly", "price_changes_yearly", "growth_since_base", "growth_lead"), _ALL_PRICES),
}

#: The job that builds a mart, what identifies its rows, and the column of few values that they are grouped by, if any.
MART_KEYS: dict[str, tuple[str, list[str], str | None]] = {
    "farmer_share_monthly": ("build_farmer_share_monthly", ["month", "geo_code", "staple"], "month"),
    "food_verdicts": ("build_food_verdicts", ["staple"], None),
    "price_changes_yearly": ("build_price_changes_yearly", ["staple"], None),
    "growth_since_2018": ("build_growth_since_base", ["staple"], None),
    "change_only_monthly": ("build_change_only_monthly", ["month", "staple"], "month"),
    "seasonal_baseline": ("build_seasonal_baseline", ["staple", "calendar_month"], None),
}

#: Every data check and reconciliation of a build, in reporting order.
CHECKS = (
    "check_unique_keys", "check_required_fields", "check_accepted_values", "check_unmapped_labels",
    "check_expected_present", "check_geography_complete", "check_basket_complete", "check_cpi_groups",
    "check_positive_prices", "check_share_above_one", "check_fill_drop", "check_spot_values",
    "reconcile_farmer_share", "reconcile_pass_through", "check_split_adds_up", "check_seasonal",
    "check_price_jumps", "check_freshness", "reconcile_growth", "reconcile_price_changes",
)
