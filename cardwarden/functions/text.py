"""Column expressions for normalizing and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_card_num(card_num_col: str = "card_num") -> Column:
    """Build the card join key by trimming outer spaces. Tabs and inner spaces are preserved."""
    return F.trim(card_num_col).alias("card")


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. Null parts are empty but keep the space."""
    return F.expr("concat_ws('', last_name, ' ', first_name, ' ', patronymic) AS fio")
