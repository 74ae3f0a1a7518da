"""Evaluate the fraud rules to find the matching transactions (hits) and their clients."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import seconds_to_interval, start_of_day
from cardwarden.operators.frames import union_all
from cardwarden.operators.hot_keys import NO_SAMPLE, Sample
from cardwarden.operators.lookups import Lookup, materialize_lookup, lookup_from_table
from cardwarden.rules.amount_probing import (
    completes_probing_sequence,
    with_previous_attempts,
)
from cardwarden.rules.city_hop import is_hop_within, locate_with_sample, with_hop_gap
from cardwarden.rules.definitions import (
    ALL_RULES,
    BEHAVIOUR_RULES,
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    Rule,
)
from cardwarden.rules.documents import is_bad_passport, is_expired_account
from cardwarden.rules.links import (
    build_card_holders,
    join_card_holders,
    sample_transactions,
    flag_blacklisted_clients,
    with_card,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.inputs import BankTables

HIT_COLUMNS = (
    "trans_id",
    "trans_date",
    "card",
    "terminal",
    "amt",
    "oper_result",
    "client_id",
)
DETAIL_COLUMNS = ("trans_id", "terminal", "amt", "oper_result")


def find_hits(
    bank: BankTables,
    rules: Collection[Rule] = ALL_RULES,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    hop_details: Sequence[str] = DETAIL_COLUMNS,
    since: date | None = None,
) -> DataFrame:
    """Return one row per `event_type`, transaction and matching card for which the rule fires.

    For city hops, any `DETAIL_COLUMNS` not in `hop_details` are null. With `since`, the result
    equals a full-history evaluation filtered to that date onwards; rows older than the rules'
    lookback window are dropped before the shuffle.
    """
    if since is None:
        return RuleEvaluator(bank, rules, limits).hits(hop_details)
    event_time = F.col("trans_date")
    start_time = start_of_day(since)
    recent_df = bank.transactions.filter(
        event_time >= start_time - seconds_to_interval(limits.reach_seconds)
    )
    hits = find_hits(replace(bank, transactions=recent_df), rules, limits, hop_details)
    return hits.filter(event_time >= start_time)


class RuleEvaluator:
    """Evaluates a set of rules against all of a bank's transactions.

    The three client-level rules share one pass over the transactions, and the card-level rule
    takes another. A single sample is reused to detect hot keys for every join and window.
    """

    def __init__(
        self,
        bank: BankTables,
        rules: Collection[Rule] = ALL_RULES,
        limits: RuleThresholds = DEFAULT_THRESHOLDS,
    ):
        self.bank = bank
        self.rules = rules
        self.limits = limits
        self._sample = sample_transactions(bank.transactions)
        setup_actions = [self._rule_holders]
        if any(rule in rules for rule in BEHAVIOUR_RULES):
            setup_actions.append(self._sample.draw)
        self._holders = run_concurrently(bank.cards.sparkSession, setup_actions)[0]

    def hits(self, hop_details: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
        """Return all hits. For city hops, any `DETAIL_COLUMNS` not in `hop_details` are null."""
        actions = []
        if client_rules := [rule for rule in self.rules if rule != Rule.CITY_HOP]:
            actions.append(partial(self._client_hits, client_rules))
        if Rule.CITY_HOP in self.rules:
            actions.append(partial(self._card_hits, hop_details))
        return union_all(run_concurrently(self.bank.cards.sparkSession, actions))

    def with_clients(self, hits: DataFrame) -> DataFrame:
        """Left join the client dimension to the hits."""
        clients = lookup_from_table(self.bank.clients)
        return clients.join_to(
            hits, "client_id", "left", self._linked_sample(), "trans_date"
        )

    def _linked_sample(self) -> Sample:
        return self._sample.through(
            lambda df: join_card_holders(df, self._holders, NO_SAMPLE)
        )

    def _rule_holders(self) -> Lookup:
        """Build the cardholder lookup with the columns that the rules need."""
        bank = self.bank
        columns = ["card", "client_id", "valid_to", "passport_valid_to"]
        clients = bank.clients
        if Rule.BAD_PASSPORT in self.rules:
            columns.append("blacklisted")
            clients = flag_blacklisted_clients(bank)
        holders = build_card_holders(bank.cards, bank.accounts, clients)
        return materialize_lookup(holders.select(columns), "holders")

    def _card_hits(self, detail_columns: Sequence[str]) -> DataFrame:
        located_df, sample = locate_with_sample(self.bank, self._sample)
        hops = with_hop_gap(located_df, detail_columns, sample).filter(
            is_hop_within(self.limits.hop_seconds)
        )
        return (
            self._holders.join_to(
                hops, "card", "inner", self._sample.through(with_card), "micros"
            )
            .withColumns(
                {
                    name: F.lit(None)
                    for name in DETAIL_COLUMNS
                    if name not in detail_columns
                }
            )
            .select(*HIT_COLUMNS, F.lit(Rule.CITY_HOP.value).alias("event_type"))
        )

    def _client_hits(self, rules: Collection[Rule]) -> DataFrame:
        conditions = {
            Rule.BAD_PASSPORT: is_bad_passport(),
            Rule.EXPIRED_ACCOUNT: is_expired_account(),
        }
        flagged_df = join_card_holders(
            self.bank.transactions, self._holders, self._sample
        ).withColumns(
            {rule.flag: conditions[rule] for rule in rules if rule in conditions}
        )
        if Rule.AMOUNT_PROBING in rules:
            num_rejections = self.limits.probing_rejections
            max_seconds = self.limits.probing_seconds
            flagged_df = with_previous_attempts(
                flagged_df, num_rejections, self._linked_sample()
            ).withColumn(
                Rule.AMOUNT_PROBING.flag,
                completes_probing_sequence(num_rejections, max_seconds),
            )
        event_types = F.array(*(F.when(F.col(rule.flag), rule.value) for rule in rules))
        return (
            flagged_df.filter(" OR ".join(rule.flag for rule in rules))
            .select(*HIT_COLUMNS, F.explode(event_types).alias("event_type"))
            .filter("event_type IS NOT NULL")
        )


def flag_transactions(transactions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add one flag per rule and a `rule_count` to every transaction, including non-hits."""
    flags = hits.groupBy("trans_id").agg(
        *(
            F.expr(f"bool_or(event_type = {rule.value})").alias(rule.flag)
            for rule in Rule
        )
    )
    return (
        transactions.join(flags, "trans_id", "left")
        .fillna({rule.flag: False for rule in Rule})
        .withColumn(
            "rule_count", F.expr(" + ".join(f"int({rule.flag})" for rule in Rule))
        )
    )
