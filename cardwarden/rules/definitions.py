"""Fraud rule identifiers and thresholds."""

from dataclasses import dataclass
from enum import IntEnum


class Rule(IntEnum):
    """A fraud rule. Its value is the report's `event_type`."""

    BAD_PASSPORT = 1
    EXPIRED_ACCOUNT = 2
    CITY_HOP = 3
    AMOUNT_PROBING = 4

    @property
    def flag(self) -> str:
        """The name of the boolean column that flags this rule's hits."""
        return self.name.lower()


ALL_RULES = tuple(Rule)
DOCUMENT_RULES = (Rule.BAD_PASSPORT, Rule.EXPIRED_ACCOUNT)
BEHAVIOUR_RULES = (Rule.CITY_HOP, Rule.AMOUNT_PROBING)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the two behaviour rules.

    Time limits are inclusive and are compared with sub-second precision.
    """

    hop_seconds: int = 3600
    probing_rejections: int = 3
    probing_seconds: int = 1200

    @property
    def reach_seconds(self) -> int:
        """The maximum lookback or lookahead that any rule needs to evaluate a transaction."""
        return max(self.hop_seconds, self.probing_seconds, 1)


DEFAULT_THRESHOLDS = RuleThresholds()
