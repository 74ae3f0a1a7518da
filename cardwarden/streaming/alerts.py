"""Streaming jobs for the four fraud rules.

Each job applies the batch implementation of its rule to the history around the incoming records,
so the alerts match a batch run regardless of arrival order and micro-batch boundaries.
"""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwarden.functions.text import normalize_card_num
from cardwarden.functions.times import to_micros
from cardwarden.operators.hot_keys import create_sample
from cardwarden.operators.joins import filter_new_keys
from cardwarden.operators.prefilter import build_prefilter
from cardwarden.rules.amount_probing import (
    completes_probing_sequence,
    with_previous_attempts,
)
from cardwarden.rules.city_hop import find_city_hops, locate_transactions
from cardwarden.rules.definitions import (
    DOCUMENT_RULES,
    DEFAULT_THRESHOLDS,
    RuleThresholds,
)
from cardwarden.rules.links import (
    build_card_holders,
    join_client_details,
    filter_known_cards,
    get_owner_transactions,
)
from cardwarden.rules.report import (
    EVENT_COLUMNS,
    find_fraud_events,
    filter_unreported_events,
)
from cardwarden.schemas import AMOUNT, FRAUD_REPORT, TEXT, TIME, build_schema
from cardwarden.sources.inputs import BankTables
from cardwarden.storage.days import affected_days_filter
from cardwarden.storage.scratch import materialize
from cardwarden.storage.table import Table
from cardwarden.streaming.job import BankStreamJob
from cardwarden.streaming.state import MergeOnReadTable, filter_near_arrivals

DOCUMENT_ALERTS_SCHEMA = StructType([FRAUD_REPORT[name] for name in EVENT_COLUMNS])
CARD_USES_SCHEMA = build_schema(trans_id=TEXT, card=TEXT, trans_date=TIME, city=TEXT)
PROBING_ALERTS_SCHEMA = build_schema(
    client_id=TEXT, trans_id=TEXT, trans_date=TIME, amt=AMOUNT
)
ATTEMPTS_SCHEMA = StructType([*PROBING_ALERTS_SCHEMA, *build_schema(oper_result=TEXT)])
BLACKLIST_FLAGS_SCHEMA = build_schema(
    passport_num=TEXT, trans_id=TEXT, trans_date=TIME, amt=AMOUNT
)

# Approximate number of rows shuffled per incoming record when filtering to the rows near a batch.
FILTER_COST_FACTOR = 8


class DocumentAlerts(BankStreamJob):
    """Apply rules 1 and 2 to a transaction stream and store the deduplicated events."""

    def __init__(self, bank: BankTables, location: str):
        super().__init__(bank, location)
        self.alerts = self.table("alerts", DOCUMENT_ALERTS_SCHEMA, day_of="event_dt")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        detected_df = find_fraud_events(
            replace(self.bank, transactions=batch_df), DOCUMENT_RULES
        )
        events_df = materialize(detected_df, "events")
        existing_alerts_df = self.alerts.read(
            days=affected_days_filter(events_df, "event_dt"), before=tag
        )
        self.alerts.append(
            filter_unreported_events(events_df, existing_alerts_df), tag=tag
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class SequenceAlerts(BankStreamJob):
    """Base class for rules that evaluate each incoming transaction with those near it in time.

    This context comes from previously streamed records and the optional `history` fact table.
    """

    def __init__(
        self,
        bank: BankTables,
        location: str,
        limits: RuleThresholds,
        history: Table | None,
        state_schema: StructType,
    ):
        super().__init__(bank, location)
        self.limits, self.history = limits, history
        self.seen = self.table("seen", state_schema, day_of="trans_date")

    @abstractmethod
    def describe(self, transactions_df: DataFrame) -> DataFrame:
        """Transform transactions into the records that the rule keeps as state."""

    def context(
        self,
        incoming_df: DataFrame,
        partition_filter: Column,
        key_col: str,
        bucket_seconds: int,
    ) -> DataFrame:
        """Return all records with an incoming record's key in the same or an adjacent time bucket.

        If the batch is a large share of the streamed records in the selected partitions, all of
        those records are included, since re-evaluating them is cheaper than filtering them out.
        """
        context_df = seen_df = self.seen.read(days=partition_filter)

        def filter_nearby(df: DataFrame) -> DataFrame:
            return materialize(
                filter_near_arrivals(
                    df, incoming_df, key_col, bucket_seconds, (-1, 0, 1)
                ),
                "context",
            )

        if seen_df.count() > FILTER_COST_FACTOR * incoming_df.count():
            context_df = filter_nearby(seen_df)
        if self.history:
            history_df = self.describe(self.history.read(days=partition_filter)).select(
                seen_df.columns
            )
            context_df = context_df.unionByName(
                filter_new_keys(
                    filter_nearby(materialize(history_df, "stored")),
                    seen_df,
                    "trans_id",
                )
            )
        return context_df


class CityHopAlerts(SequenceAlerts):
    """Apply rule 3 to a transaction stream. A new record can also flag an earlier transaction."""

    def __init__(
        self,
        bank: BankTables,
        location: str,
        limits: RuleThresholds = DEFAULT_THRESHOLDS,
        history: Table | None = None,
    ):
        super().__init__(bank, location, limits, history, CARD_USES_SCHEMA)
        self.alerts = self.table("alerts", CARD_USES_SCHEMA, day_of="trans_date")

    def describe(self, transactions_df: DataFrame) -> DataFrame:
        return locate_transactions(transactions_df, self.bank.terminals)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        window_seconds = self.limits.hop_seconds
        self.seen.append(self.describe(batch_df), tag=tag)
        incoming_df = self.seen.read_tagged(tag)
        partition_filter = affected_days_filter(
            incoming_df, "trans_date", window_seconds
        )
        context_df = self.context(
            incoming_df, partition_filter, "card", window_seconds
        ).withColumn("micros", to_micros())
        hops_df = materialize(
            find_city_hops(context_df, window_seconds).select(CARD_USES_SCHEMA.names),
            "hops",
        )
        existing_alerts_df = self.alerts.read(days=partition_filter, before=tag)
        new_hops_df = hops_df.join(existing_alerts_df, "trans_id", "left_anti")
        cards_df = build_prefilter(hops_df, ["card"], hops_df.count()).thin(
            self.bank.cards, [normalize_card_num()]
        )
        self.alerts.append(
            filter_known_cards(
                new_hops_df, cards_df, create_sample(hops_df, ["trans_id"])
            ),
            tag=tag,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class ProbingAlerts(SequenceAlerts):
    """Apply rule 4 to a transaction stream. A late record can complete or invalidate a sequence.

    Time buckets are as long as the rule's time limit, so an incoming record can only affect
    successful transactions in its own bucket and the next. Those are re-evaluated, with the
    preceding bucket as context.
    """

    def __init__(
        self,
        bank: BankTables,
        location: str,
        limits: RuleThresholds = DEFAULT_THRESHOLDS,
        history: Table | None = None,
    ):
        super().__init__(bank, location, limits, history, ATTEMPTS_SCHEMA)
        self.alerts = MergeOnReadTable(
            self,
            "alerts",
            PROBING_ALERTS_SCHEMA,
            ["client_id", "trans_id"],
            day_of="trans_date",
        )

    def describe(self, transactions_df: DataFrame) -> DataFrame:
        timestamped_df = transactions_df.filter("trans_date IS NOT NULL")
        return join_client_details(replace(self.bank, transactions=timestamped_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        num_rejections = self.limits.probing_rejections
        window_seconds = self.limits.probing_seconds
        self.seen.append(self.describe(batch_df), tag=tag)
        incoming_df = self.seen.read_tagged(tag)
        partition_filter = affected_days_filter(
            incoming_df, "trans_date", 2 * window_seconds
        )

        context_df = self.context(
            incoming_df, partition_filter, "client_id", window_seconds
        )
        matches_df = with_previous_attempts(context_df, num_rejections).filter(
            completes_probing_sequence(num_rejections, window_seconds)
        )
        existing_alerts_df = self.alerts.read(
            days=partition_filter, before=batch_id
        ).withColumn("found", F.lit(False))
        combined_df = existing_alerts_df.union(
            matches_df.select(*self.alerts.columns, F.lit(True))
        )
        affected_df = filter_near_arrivals(
            materialize(combined_df, "hits"),
            incoming_df,
            "client_id",
            window_seconds,
            (0, 1),
        )
        changes_df = materialize(affected_df, "judged")
        self.alerts.revise(
            batch_id,
            changes_df.filter("found"),
            withdrawn=changes_df.filter("NOT found"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class BlacklistRescreen(BankStreamJob):
    """Flag all stored transactions for a passport when it first appears in the blacklist stream.

    Blacklists are cumulative, so most rows are duplicates of earlier ones. Transaction history is
    scanned only when a batch contains a passport that has not been screened yet.
    """

    def __init__(self, bank: BankTables, location: str):
        super().__init__(bank, location)
        self.screened = self.table("screened", build_schema(passport_num=TEXT))
        self.flags = self.table("flags", BLACKLIST_FLAGS_SCHEMA, day_of="trans_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("passport_num").filter(
            F.col("passport_num").isNotNull()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch_id)
        screened_df = self.screened.read(before=tag)
        self.screened.append(
            batch_df.distinct().join(screened_df, "passport_num", "left_anti"), tag=tag
        )
        blacklisted_clients_df = self.bank.clients.join(
            self.screened.read_tagged(tag), "passport_num", "left_semi"
        )
        if not blacklisted_clients_df.isEmpty():
            holders_df = build_card_holders(
                self.bank.cards, self.bank.accounts, blacklisted_clients_df
            )
            flagged_df = get_owner_transactions(
                self.bank.transactions, holders_df, "passport_num"
            )
            self.flags.append(flagged_df, tag=tag)

    def result(self) -> DataFrame:
        return self.flags.read()
