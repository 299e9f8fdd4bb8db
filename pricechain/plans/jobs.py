"""Named jobs: one function per published table, report or check.

Every function takes a Spark session and the folder holding the input tables
and returns a lazy DataFrame with the job's documented columns.  Reports and
checks run over the whole input; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricechain.plans.build import PriceBuild


def _build(spark: SparkSession, root: str) -> PriceBuild:
    return PriceBuild(spark, root)


def _cols(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names)


# -- releases -----------------------------------------------------------------

def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every downloaded body by its table's header bytes."""
    return _cols(_build(spark, root).validated, "payload_id", "table_id", "updated", "expected_layout",
                 "accepted", "reason")


def ingest_releases(spark: SparkSession, root: str) -> DataFrame:
    """Land every listed release with an accepted body in the lasting store, and return what it holds."""
    from pricechain.plans.refresh import ingest_report
    return _cols(ingest_report(spark, root), "table_id", "updated", "released_at", "path", "payload_id",
                 "fetched_at", "n_bytes")


def new_releases(spark: SparkSession, root: str) -> DataFrame:
    """The download plan: listed releases without an accepted body yet."""
    return _build(spark, root).new_releases


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Landed releases per table with kind, recency rank and whether the models read them."""
    return _cols(_build(spark, root).catalog, "table_id", "updated", "released_at", "kind",
                 "snapshot_rank", "kept")


# -- staging and conforming ---------------------------------------------------

def stage_retail(spark: SparkSession, root: str) -> DataFrame:
    """Long retail panel of the two newest releases of each retail table, gaps kept."""
    return _build(spark, root).stage_retail


def stage_farmgate(spark: SparkSession, root: str) -> DataFrame:
    """Long farm-gate panel (national and region rows, months or quarters)."""
    return _build(spark, root).stage_farmgate


def stage_wholesale(spark: SparkSession, root: str) -> DataFrame:
    """Long wholesale panel (national and region rows, months)."""
    return _build(spark, root).stage_wholesale


def stage_cpi(spark: SparkSession, root: str) -> DataFrame:
    """Price index per group and month from the newest index release."""
    return _build(spark, root).stage_cpi


def conform_retail(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-null retail prices with place code, canonical name and commodity group."""
    return _build(spark, root).conform_retail


def release_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Cells the newest release of each price table changed, added or blanked."""
    return _build(spark, root).release_revisions


def basket_prices(spark: SparkSession, root: str) -> DataFrame:
    """Basket items' store prices with month-ago, year-ago and national comparisons."""
    return _build(spark, root).basket_prices


def farm_equivalent_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest farm-gate prices per item and place in retail units, exclusions removed."""
    return _build(spark, root).farm_equivalent_prices


def exclusion_audit(spark: SparkSession, root: str) -> DataFrame:
    """The farm-price rows exclusion rules remove, with the rule's reason."""
    return _build(spark, root).exclusion_audit


# -- marts and their measures -------------------------------------------------

def build_farmer_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The farmer's share mart: farm versus store price per month, place and item."""
    return _build(spark, root).farmer_share_monthly


def build_change_only_monthly(spark: SparkSession, root: str) -> DataFrame:
    """National monthly farm and store prices of unlike products."""
    return _build(spark, root).change_only_monthly


def cpi_changes(spark: SparkSession, root: str) -> DataFrame:
    """Index means over the base year and the trailing 12 months, and the yardstick changes."""
    return _build(spark, root).cpi_changes


def real_prices(spark: SparkSession, root: str) -> DataFrame:
    """National monthly farm and store prices deflated by the all-items index."""
    return _build(spark, root).real_prices


def price_moves(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year real farm and store moves, tagged up or down."""
    return _build(spark, root).price_moves


def pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Per item and direction, how much of real farm moves stores passed on."""
    return _build(spark, root).pass_through


def margin_parts(spark: SparkSession, root: str) -> DataFrame:
    """Traders' and stores' part of the store price, base year and trailing 12 months."""
    return _build(spark, root).margin_parts


def build_food_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per-item verdicts: did the gap grow faster than inflation since the base year."""
    return _build(spark, root).food_verdicts


def build_price_changes_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Each item's change against a year earlier at the latest period of its frequency."""
    return _build(spark, root).price_changes_yearly


def build_growth_since_base(spark: SparkSession, root: str) -> DataFrame:
    """Farm and store growth from the base year to the trailing 12 months beside index growth."""
    return _build(spark, root).growth_since_base


# -- seasonality --------------------------------------------------------------

def seasonal_index(spark: SparkSession, root: str) -> DataFrame:
    """National store price over its own year's mean for complete years."""
    return _build(spark, root).seasonal_index


def seasonal_band(spark: SparkSession, root: str) -> DataFrame:
    """Usual range of seasonal ratios per item and calendar month."""
    return _build(spark, root).seasonal_band


def approx_seasonal_band(spark: SparkSession, root: str) -> DataFrame:
    """The seasonal band from quantile sketches, for very many items."""
    return _build(spark, root).approx_seasonal_band


def trailing_level(spark: SparkSession, root: str) -> DataFrame:
    """Each item's price level over the 12 months before its latest month."""
    return _build(spark, root).trailing_level


def build_seasonal_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The seasonal mart: usual price band per item and calendar month beside this year's prices."""
    return _build(spark, root).seasonal_baseline


def usual_year(spark: SparkSession, root: str) -> DataFrame:
    """Each item's last twelve months with the usual band, in month order."""
    return _build(spark, root).usual_year


def season_reading(spark: SparkSession, root: str) -> DataFrame:
    """Per item: seasonal or not, cheapest and dearest month, latest price against the band."""
    return _build(spark, root).season_reading


# -- summaries ----------------------------------------------------------------

def rebase_series(spark: SparkSession, root: str) -> DataFrame:
    """Each item's national farm, wholesale and store price as a change from its base-year mean."""
    return _build(spark, root).rebase_series


def latest_split(spark: SparkSession, root: str) -> DataFrame:
    """Each item's latest split of 100 store-price units, per place."""
    return _build(spark, root).latest_split


def typical_split(spark: SparkSession, root: str) -> DataFrame:
    """The typical split per place over items with all three parts."""
    return _build(spark, root).typical_split


def rounded_split(spark: SparkSession, root: str) -> DataFrame:
    """The typical split in whole units by largest remainder."""
    return _build(spark, root).rounded_split


def median_parts(spark: SparkSession, root: str) -> DataFrame:
    """Median traders' and stores' parts across items, then and now."""
    return _build(spark, root).median_parts


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Farm, wholesale and store prices as long rows for charting."""
    return _build(spark, root).price_lines


def episode_trough(spark: SparkSession, root: str) -> DataFrame:
    """The month the chosen item's farm price bottomed in the chosen range."""
    return _build(spark, root).episode_trough


def growth_lead(spark: SparkSession, root: str) -> DataFrame:
    """Items ranked by how far store growth led farm growth."""
    return _build(spark, root).growth_lead


def move_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """Store move per 10 units of farm move, up and down."""
    return _build(spark, root).move_asymmetry


def basket_choices(spark: SparkSession, root: str) -> DataFrame:
    """The default basket, then every other fully split item A to Z."""
    return _build(spark, root).basket_choices


def basket_receipts(spark: SparkSession, root: str) -> DataFrame:
    """A receipt per basket in whole units, with a total row."""
    return _build(spark, root).basket_receipts


def basket_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per basket: its most common price period and the lines priced in another."""
    return _build(spark, root).basket_periods


def newest_move(spark: SparkSession, root: str) -> DataFrame:
    """The national farmer's share that moved most in the newest month."""
    return _build(spark, root).newest_move


def share_vs_typical(spark: SparkSession, root: str) -> DataFrame:
    """Each item's rounded farmer part against its place's typical part."""
    return _build(spark, root).share_vs_typical


def headline_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures."""
    return _build(spark, root).headline_summary


def claims_for_items(spark: SparkSession, root: str) -> DataFrame:
    """Public claims about each basket item or its category, newest first."""
    return _build(spark, root).claims_for_items


def fines_total(spark: SparkSession, root: str) -> DataFrame:
    """Total fines on suspects per claimed item or category."""
    return _build(spark, root).fines_total


def release_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Latest data month and latest release time of the share mart."""
    return _build(spark, root).release_watermark


# -- checks -------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once in the staged and modelled price tables."""
    return _build(spark, root).check_unique_keys


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in columns the models require."""
    return _build(spark, root).check_required_fields


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their allowed set."""
    return _build(spark, root).check_accepted_values


def check_unmapped_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels and codes the reference tables cannot resolve."""
    return _build(spark, root).check_unmapped_labels


def check_expected_present(spark: SparkSession, root: str) -> DataFrame:
    """Registered tables and mapped commodities missing from the latest releases."""
    return _build(spark, root).check_expected_present


def check_geography_complete(spark: SparkSession, root: str) -> DataFrame:
    """Places missing from a retail table's latest release."""
    return _build(spark, root).check_geography_complete


def check_basket_complete(spark: SparkSession, root: str) -> DataFrame:
    """Basket items without a national store price in a covered month."""
    return _build(spark, root).check_basket_complete


def check_cpi_groups(spark: SparkSession, root: str) -> DataFrame:
    """Index groups missing or unexpected, wrong place, repeated months."""
    return _build(spark, root).check_cpi_groups


def check_positive_prices(spark: SparkSession, root: str) -> DataFrame:
    """Non-positive retail prices and base-year gaps."""
    return _build(spark, root).check_positive_prices


def check_share_above_one(spark: SparkSession, root: str) -> DataFrame:
    """Warn: farmer's shares outside (0, 1]."""
    return _build(spark, root).check_share_above_one


def check_fill_drop(spark: SparkSession, root: str) -> DataFrame:
    """Retail tables whose newest release lost many filled cells."""
    return _build(spark, root).check_fill_drop


def check_spot_values(spark: SparkSession, root: str) -> DataFrame:
    """Hand-read values the staged data lacks or contradicts."""
    return _build(spark, root).check_spot_values


def reconcile_farmer_share(spark: SparkSession, root: str) -> DataFrame:
    """The share mart against an independent recomputation."""
    return _build(spark, root).reconcile_farmer_share


def reconcile_pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Verdict pass-through figures against a recomputation."""
    return _build(spark, root).reconcile_pass_through


def check_split_adds_up(spark: SparkSession, root: str) -> DataFrame:
    """Share rows whose wholesale price or cuts disagree with a recomputation."""
    return _build(spark, root).check_split_adds_up


def check_seasonal(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal years and bands that are not sane."""
    return _build(spark, root).check_seasonal


def check_price_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Warn: national prices jumping over twice or under half the previous row."""
    return _build(spark, root).check_price_jumps


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Warn when the latest national month is stale against today."""
    return _build(spark, root).check_freshness


def reconcile_growth(spark: SparkSession, root: str) -> DataFrame:
    """The growth mart against a recomputation."""
    return _build(spark, root).reconcile_growth


def reconcile_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """The yearly change mart against a recomputation."""
    return _build(spark, root).reconcile_price_changes


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every check of one build: violations, severity, failure, and the publish decision."""
    return _build(spark, root).quality_gate


def verdict_recomputation(spark: SparkSession, root: str) -> DataFrame:
    """Every verdict computed a second way, beside the mart's."""
    return _build(spark, root).verdict_recomputation


def basket_change_recomputation(spark: SparkSession, root: str) -> DataFrame:
    """Per item, how many yearly price changes of the basket agree with a recomputation."""
    return _build(spark, root).basket_change_recomputation


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Broken links between the hand-kept tables."""
    return _build(spark, root).orphan_references


def index_rebased_growth(spark: SparkSession, root: str) -> DataFrame:
    """Price growth since the base year, less the growth of each price-index group."""
    return _build(spark, root).index_rebased_growth


def declared_rules_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values in marts and hand-kept tables that break the rules declared for them."""
    return _build(spark, root).declared_rules_audit


def squeeze_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which the farm price was down on a year earlier but the store price wasn't."""
    return _build(spark, root).squeeze_episodes


def store_price_lag(spark: SparkSession, root: str) -> DataFrame:
    """How closely store prices follow farm prices after 0 to 6 months, per place and item."""
    return _build(spark, root).store_price_lag


def exclusion_review(spark: SparkSession, root: str) -> DataFrame:
    """Places and items whose farm prices suggest unlike units, beside the present exclusions."""
    return _build(spark, root).exclusion_review


def publication_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the six marts that the newest release day adds, removes or changes."""
    return _build(spark, root).publication_diff


def regional_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """How each commodity's store price spreads over the provinces of every region and the nation."""
    return _build(spark, root).regional_price_spread


def yearly_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """How each commodity's store prices spread over all provinces and months of a year, from stored sketches of each release."""
    return _build(spark, root).yearly_price_spread


def release_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The downloads that each published share's farm, store and wholesale prices were read from."""
    return _build(spark, root).release_lineage


def verdict_history(spark: SparkSession, root: str) -> DataFrame:
    """Each item's verdict as it stood after every release day."""
    return _build(spark, root).verdict_history


def price_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price that a published cell has held, over all releases."""
    return _build(spark, root).price_revision_history


# -- lake ---------------------------------------------------------------------

def stream_land_releases(spark: SparkSession, root: str) -> DataFrame:
    """The landing job run incrementally over the payload table as a stream."""
    from pricechain.plans.refresh import stream_landing_report
    return stream_landing_report(spark, root)


def mart_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Per mart: whether to rebuild (missing, older than the newest landed release, or forced)."""
    from pricechain.plans.refresh import staleness_report
    return staleness_report(spark, root)


def lake_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the raw snapshots and the marts as SQL views; their row counts."""
    from pricechain.plans.refresh import lake_views as register
    return register(spark, root)


def raw_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every landed release as published, also as the SQL view `raw`."""
    _build(spark, root).raw_cells.createOrReplaceTempView("raw")
    return spark.table("raw")


def refresh_and_publish(spark: SparkSession, root: str) -> DataFrame:
    """Daily refresh: land, rebuild stale marts, check, publish only when no error check fails."""
    from pricechain.plans.refresh import refresh_report
    return refresh_report(spark, root)
