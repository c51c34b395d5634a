"""Input tables for a pipeline run and the shared DataFrame views that all jobs build on."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from tallyline import schemas
from tallyline.functions.lines import is_current, is_sale
from tallyline.operators import (
    attribution,
    catalogue,
    cleaning,
    enrichment,
    owners,
    rule_lists,
)
from tallyline.operators.class_sums import sum_by_class
from tallyline.operators.joins import salt_for_lookups
from tallyline.settings import Settings
from tallyline.sources.inputs import Source
from tallyline.sources.reader import InputReader
from tallyline.sources.typed_store import TypedStore
from tallyline.sources.versions import combined_version, content_version, file_state
from tallyline.vocabulary import CURRENT, PRIOR

# Rule lists a view can apply. Each job requests only the lists that affect its result, so the rest are never read.
AGED_LIST = ("aged_stock",)
CLASS_LISTS = (*AGED_LIST, "new_listings", "clearance")
ALL_LISTS = (*CLASS_LISTS, "developed")


class OrderViews:
    """Views over the input tables, with exact decimal amounts. Tables are opened and validated on first use.

    Methods that accept ``*periods`` default to both the current and prior period.
    """

    def __init__(self, spark: SparkSession, source: Source, settings: Settings) -> None:
        self.spark = spark
        self.source = source
        self.settings = settings
        self._inputs = InputReader(spark, source, settings)

    def table(self, name: str) -> DataFrame:
        """Read a full input table with all columns as strings."""
        if name not in schemas.ORDER_TABLES.values():
            return self._inputs.fetch(name)
        is_unreported = isnull("platform") | ~col("platform").isin(
            *self.settings.platforms
        )
        return self._inputs.fetch(name, parts=[*self._each_platform(), is_unreported])

    def reported_rows(self, name: str) -> DataFrame:
        """Read an order table filtered to the reported platforms, with all columns as strings."""
        return self._inputs.fetch(
            name,
            col("platform").isin(*self.settings.platforms),
            parts=self._each_platform(),
        )

    def owner_snapshot(
        self, owner_month: str, platforms: Sequence[str] | None = None
    ) -> DataFrame:
        """Read one month's ``account_owners`` rows that have a valid owner, optionally filtered by platform."""
        is_valid = (
            col("owner_month") == owner_month
        ) & owners.has_valid_account_owner()
        where = (
            is_valid
            if platforms is None
            else is_valid & col("platform").isin(*platforms)
        )
        return self._inputs.fetch("account_owners", where)

    def owned_products(self) -> DataFrame:
        """Read the SKU and owner columns of catalogue rows that have at least one valid owner."""
        owner_columns = list(dict.fromkeys(self.settings.site_owner_columns.values()))
        has_owner = reduce(
            or_, map(owners.names_product_owner, owner_columns), lit(False)
        )
        return self._inputs.fetch("products", has_owner, ["sku", *owner_columns])

    def titles(self) -> DataFrame:
        """Read the SKU and title of every catalogue row."""
        return self._inputs.fetch("products", columns=["sku", "product_title"])

    def check_inputs(self, *names: str) -> None:
        """Validate the given tables (default: all nine) to catch missing tables or columns before any write."""
        for name in names or schemas.input_columns(self.settings):
            self._inputs.open(name)

    def reads_files(self, name: str) -> bool:
        """Return whether the table is read directly from files in an input directory."""
        uses_typed_store = (
            self.settings.typed_dir is not None
            and name in schemas.ORDER_TABLES.values()
        )
        return not uses_typed_store and self._inputs.is_in_folder(name)

    def version(self, *names: str) -> str:
        """Return a digest that changes whenever the given tables or the settings that filter them change."""
        period_by_table = {
            table: period for period, table in schemas.ORDER_TABLES.items()
        }

        def get_table_version(name: str) -> str:
            if self.reads_files(name):
                return file_state(self.table(name)).digest
            return content_version(
                self.typed(period_by_table[name])
                if name in period_by_table
                else self.table(name)
            )

        return combined_version(*map(get_table_version, names), self.settings.selection)

    def month_of(self, period: str) -> str:
        """Return the period's booking month as ``yyyyMM``."""
        return f"{self.settings.month_start if period == CURRENT else self.settings.prior_month_start:%Y%m}"

    def raw(self, *periods: str) -> DataFrame:
        """Return the raw order rows with an added ``period`` column."""
        return _union_periods(self.table, periods)

    def typed(self, *periods: str) -> DataFrame:
        """Return typed order lines for the reported platforms, without excluded SKUs."""
        if self.settings.typed_dir is None:
            raw_df = cleaning.exclude_skus(
                _union_periods(self.reported_rows, periods), self.settings.excluded_skus
            )
            return cleaning.cast_order_columns(raw_df, self.settings.strict)
        store = TypedStore(self.settings.typed_dir)
        typed_df = reduce(
            DataFrame.union,
            (store.read(self.spark, period) for period in periods or (CURRENT, PRIOR)),
        )
        return cleaning.filter_reported_lines(typed_df, self.settings)

    def net(self, *periods: str) -> DataFrame:
        """Return typed order lines with refund revenue set to zero."""
        return enrichment.zero_refund_revenue(self.typed(*periods))

    def sales(self, *periods: str) -> DataFrame:
        """Return typed order lines, excluding refunds and resends."""
        return self.typed(*periods).filter(is_sale())

    def prior_to_date(self) -> DataFrame:
        """Return prior-month net lines up to the equivalent month-to-date cutoff."""
        return cleaning.apply_prior_period_cutoff(self.net(PRIOR), self.settings)

    def comparable(self) -> DataFrame:
        """Return net lines for the current month and the prior month to date."""
        return self.net().filter(
            is_current() | cleaning.is_before_cutoff(self.settings)
        )

    def clearance(self) -> DataFrame:
        """Return each clearance SKU with its start time."""
        return rule_lists.clearance_skus(
            self.table("clearance_batches"), self.table("clearance_items")
        )

    def sku_rules(self, list_names: Collection[str] = ALL_LISTS) -> DataFrame:
        """Combine the given rule lists into a lookup table with one row per SKU."""
        return rule_lists.sku_rules(**self._lists(list_names))

    def warehouse_keys(self) -> DataFrame:
        """Return the lookup keys from the Amazon aged-stock sheet."""
        return rule_lists.warehouse_rules(self.table("aged_stock"))

    def clearance_miss(self) -> str:
        """Return the effective ``clearance_miss`` setting, which applies only while a clearance batch is active."""
        use_null = self.settings.clearance_miss == "null"
        return (
            "null"
            if use_null
            and not rule_lists.active_batches(self.table("clearance_batches")).isEmpty()
            else "keep"
        )

    def account_assignments(self, owner_month: str | None = None) -> DataFrame:
        """Return the account owners for a month, defaulting to ``settings.owner_month``."""
        month = owner_month or self.settings.owner_month
        return owners.account_assignments(self.owner_snapshot(month), month)

    def site_owners(self) -> DataFrame:
        """Return the eBay owners of each catalogue row that has at least one."""
        return owners.site_owners(
            self.owned_products(), self.settings.site_owner_columns
        )

    def site_assignments(self) -> DataFrame:
        """Return the eBay owners, with one row per site, SKU and owner."""
        return owners.site_assignments(
            self.owned_products(), self.settings.site_owner_columns
        )

    def owner_rows(self, owner_month: str | None = None) -> DataFrame:
        """Return account and eBay owners for the reported platforms, with a common join key."""
        owners_df = owners.owner_rows(
            self.account_assignments(owner_month), self.site_assignments()
        )
        return cleaning.select_platforms(owners_df, self.settings.platforms)

    def credit(self, df: DataFrame) -> DataFrame:
        """Attribute individual typed order lines to salespeople without classifying them."""
        return attribution.normalise_salesperson(self._assign(df, self.site_owners()))

    def credit_with_copies(self, df: DataFrame) -> DataFrame:
        """Attribute lines like ``credit``, but count duplicate owner rows in ``copies`` instead of fanning out."""
        sites = self.settings.site_owner_columns
        count_columns = ("account_copies", "listing_copies")
        accounts_df = attribution.deduplicate_with_counts(
            self.account_assignments(), "account_copies"
        )
        products_df = attribution.deduplicate_with_counts(
            self.owned_products(), "listing_copies"
        )
        listings_df = owners.site_owners(products_df, sites, "listing_copies")
        attributed_df = attribution.normalise_salesperson(
            attribution.assign_owners(df, accounts_df, listings_df, sites)
        )
        return attributed_df.withColumn(
            "copies", coalesce(*count_columns, lit(1))
        ).drop(*count_columns)

    def credit_for_summing(self, df: DataFrame) -> DataFrame:
        """Attribute order lines and multiply their amounts and ``line_count`` by ``copies``."""
        return attribution.scale_by_copies(
            self.credit_with_copies(df).withColumn("line_count", lit(1))
        )

    def owner_sums(self, df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Count lines and sum amounts by owner key and the ``group_by`` columns."""
        return attribution.sum_by_owner_key(
            df, self.settings.site_owner_columns, group_by
        )

    def credit_sums(self, df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Attribute the ``owner_sums`` aggregates to salespeople."""
        return attribution.credit_sums(self.owner_sums(df, group_by), self.owner_rows())

    def enriched(self, list_names: Collection[str] = ALL_LISTS) -> DataFrame:
        """Return current-month order lines after amount adjustment and classification."""
        (enriched_df,) = self._enrich(self.typed(CURRENT), list_names)
        return enriched_df.select(*schemas.ENRICHED_COLUMNS)

    def class_sums(self, list_names: Collection[str]) -> DataFrame:
        """Return current-month attributed totals by stock class, order type and negative-profit flag."""
        df = enrichment.adjust_amounts(self.typed(CURRENT)).withColumn(
            "below_zero", col("profit") < 0
        )
        sites = self.settings.site_owner_columns
        group_by = ["order_type", "below_zero"]
        sums_df = sum_by_class(
            df,
            sites,
            group_by,
            **self._lists(list_names),
            on_miss=self.clearance_miss(),
        )
        return attribution.credit_sums(sums_df, self.owner_rows())

    def assigned(
        self, list_names: Collection[str] = ALL_LISTS, where: Column | None = None
    ) -> DataFrame:
        """Return current-month classified lines with unnormalised owner names, or null where unmatched.

        ``where`` filters the typed lines up front, as a later filter cannot be pushed down past a salted shuffle join.
        """
        df = self.typed(CURRENT) if where is None else self.typed(CURRENT).filter(where)
        return self._assign_classified(df, list_names).select(
            *schemas.ATTRIBUTED_COLUMNS
        )

    def credited(
        self, list_names: Collection[str] = ALL_LISTS, where: Column | None = None
    ) -> DataFrame:
        """Return the ``assigned`` lines with normalised salesperson names."""
        return attribution.normalise_salesperson(self.assigned(list_names, where))

    def titled(self) -> DataFrame:
        """Return the ``assigned`` lines once per catalogue row, with its ``product_title`` and ``title_number``."""
        titled_df = self._assign_classified(
            self.typed(CURRENT), ALL_LISTS, catalogue.numbered_titles(self.titles())
        )
        return titled_df.select(*schemas.STATEMENT_COLUMNS, "title_number")

    def statement(self) -> DataFrame:
        """Return current-month attributed lines with product titles."""
        return attribution.normalise_salesperson(self.titled()).drop("title_number")

    def prior_statement(self) -> DataFrame:
        """Return prior month-to-date lines, flagged by that month's developed list and attributed to current owners."""
        df, rules_df, site_owners_df = salt_for_lookups(
            self.prior_to_date(),
            ["sku"],
            self.sku_rules(["developed"]),
            self.site_owners(),
        )
        flagged_df = enrichment.flag_developed_prior(
            enrichment.with_sku_rules(df, rules_df)
        )
        attributed_df = attribution.normalise_salesperson(
            self._assign(flagged_df, site_owners_df)
        )
        return attributed_df.select(*schemas.PRIOR_STATEMENT_COLUMNS)

    def _each_platform(self) -> list[Column]:
        return [
            col("platform") == platform
            for platform in dict.fromkeys(self.settings.platforms)
        ]

    def _lists(self, list_names: Collection[str]) -> dict[str, DataFrame]:
        tables = {name: self.table(name) for name in list_names if name != "clearance"}
        if "clearance" in list_names:
            batches_df = self.table("clearance_batches")
            items_df = self.table("clearance_items")
            tables["clearance"] = rule_lists.clearance_entries(batches_df, items_df)
        return tables

    def _enrich(
        self, df: DataFrame, list_names: Collection[str], *lookups: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Return the enriched lines, followed by ``lookups`` prepared to join on SKU without another shuffle."""
        df, rules_df, *lookups = enrichment.prepare_lookups(
            df, self.warehouse_keys(), self.sku_rules(list_names), *lookups
        )
        return enrichment.enrich_orders(df, rules_df, self.clearance_miss()), *lookups

    def _assign(self, df: DataFrame, site_owners_df: DataFrame) -> DataFrame:
        accounts_df = self.account_assignments()
        return attribution.assign_owners(
            df, accounts_df, site_owners_df, self.settings.site_owner_columns
        )

    def _assign_classified(
        self, df: DataFrame, list_names: Collection[str], *title_dfs: DataFrame
    ) -> DataFrame:
        """Join rules, owners and optional titles, shuffling the order lines by SKU at most once."""
        eligible_df = df.filter(
            attribution.is_attributable(self.settings.site_owner_columns)
        )
        enriched_df, site_owners_df, *title_dfs = self._enrich(
            eligible_df, list_names, self.site_owners(), *title_dfs
        )
        return reduce(
            catalogue.attach_titles,
            title_dfs,
            self._assign(enriched_df, site_owners_df),
        )


def _union_periods(
    read_table: Callable[[str], DataFrame], periods: Sequence[str]
) -> DataFrame:
    """Union the order tables for the given periods (default: both), adding a leading ``period`` column."""
    period_dfs = (
        read_table(schemas.ORDER_TABLES[period]).select(
            lit(period).alias("period"), "*"
        )
        for period in periods or (CURRENT, PRIOR)
    )
    return reduce(DataFrame.union, period_dfs)
