"""Table schemas, dimension specs and the fixed values the warehouse relies on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# End date of a version that is still current.
OPEN_END = dt.datetime(5999, 12, 1)
# Stand-in for "no following transaction" in the card sequence.
NEXT_DATE_DEFAULT = dt.datetime(5999, 12, 31)
# Stand-in for "no preceding transaction" in the card sequence.
PREV_DATE_DEFAULT = dt.datetime(1900, 1, 1)
# Starting value of every high-water mark.
INITIAL_WATERMARK = dt.datetime(1900, 1, 1)
# Placeholder text the report uses for a missing neighbour value ("no data").
NO_DATA = "нет данных"

# Report labels of the four fraud rules, in priority order (the report is in Russian):
# expired or blacklisted passport, invalid contract, different cities within one hour,
# amount guessing.
LABEL_BAD_PASSPORT = "Совершение операции при просроченном или заблокированном паспорте"
LABEL_INVALID_CONTRACT = "Совершение операции при недействующем договоре"
LABEL_CITY_HOP = "Совершение операций в разных городах в течение одного часа"
LABEL_AMOUNT_GUESSING = "Попытка подбора суммы"

TS = TimestampNTZType()
MONEY = DecimalType(18, 2)

# Watermark sources, in the order the warehouse reports them.
WATERMARK_SOURCES = ("cards", "accounts", "clients", "blacklist", "transactions")


@dataclass(frozen=True)
class DimensionSpec:
    """A type-2 dimension: where it comes from and how its history is stored.

    ``attributes`` pairs each source column with its stored name and type.
    """

    name: str
    source_table: str
    source_key: str
    key: str
    key_type: object
    attributes: tuple[tuple[str, str, object], ...]

    @property
    def attribute_names(self) -> list[str]:
        return [stored for _, stored, _ in self.attributes]

    @property
    def history_schema(self) -> StructType:
        fields = [StructField(self.key, StringType())]
        fields += [StructField(stored, typ) for _, stored, typ in self.attributes]
        fields += [
            StructField("effective_from", TS),
            StructField("effective_to", TS),
            StructField("deleted_flg", IntegerType()),
        ]
        return StructType(fields)

    @property
    def history_columns(self) -> list[str]:
        return [f.name for f in self.history_schema.fields]


CARDS = DimensionSpec(
    name="cards",
    source_table="card_src",
    source_key="card_num",
    key="card_num",
    key_type=StringType(),
    attributes=(("account", "account_num", StringType()),),
)

ACCOUNTS = DimensionSpec(
    name="accounts",
    source_table="account_src",
    source_key="account",
    key="account_num",
    key_type=StringType(),
    attributes=(
        ("valid_to", "valid_to", DateType()),
        ("client", "client", StringType()),
    ),
)

CLIENTS = DimensionSpec(
    name="clients",
    source_table="client_src",
    source_key="client_id",
    key="client_id",
    key_type=StringType(),
    attributes=(
        ("last_name", "last_name", StringType()),
        ("first_name", "first_name", StringType()),
        ("patronymic", "patronymic", StringType()),
        ("date_of_birth", "date_of_birth", DateType()),
        ("passport_num", "passport_num", StringType()),
        ("passport_valid_to", "passport_valid_to", DateType()),
        ("phone", "phone", StringType()),
    ),
)

TERMINALS = DimensionSpec(
    name="terminals",
    source_table="terminal_drops",
    source_key="terminal_id",
    key="terminal_id",
    key_type=StringType(),
    attributes=(
        ("terminal_type", "terminal_type", StringType()),
        ("terminal_city", "terminal_city", StringType()),
        ("terminal_address", "terminal_address", StringType()),
    ),
)

SOURCE_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
ALL_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS, TERMINALS)
DIMENSIONS_BY_NAME = {d.name: d for d in ALL_DIMENSIONS}


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


CARD_SRC_SCHEMA = _struct(
    ("card_num", StringType()), ("account", StringType()),
    ("create_dt", TS), ("update_dt", TS), ("snap_dt", DateType()),
)
ACCOUNT_SRC_SCHEMA = _struct(
    ("account", StringType()), ("valid_to", DateType()), ("client", StringType()),
    ("create_dt", TS), ("update_dt", TS), ("snap_dt", DateType()),
)
CLIENT_SRC_SCHEMA = _struct(
    ("client_id", StringType()), ("last_name", StringType()), ("first_name", StringType()),
    ("patronymic", StringType()), ("date_of_birth", DateType()), ("passport_num", StringType()),
    ("passport_valid_to", DateType()), ("phone", StringType()),
    ("create_dt", TS), ("update_dt", TS), ("snap_dt", DateType()),
)
TRANSACTION_DROP_SCHEMA = _struct(
    ("trans_id", StringType()), ("transaction_date", StringType()), ("amount", StringType()),
    ("card_num", StringType()), ("oper_type", StringType()), ("oper_result", StringType()),
    ("terminal", StringType()), ("file_name", StringType()),
)
TERMINAL_DROP_SCHEMA = _struct(
    ("terminal_id", StringType()), ("terminal_type", StringType()),
    ("terminal_city", StringType()), ("terminal_address", StringType()),
    ("file_name", StringType()),
)
BLACKLIST_DROP_SCHEMA = _struct(
    ("entry_date", DateType()), ("passport", StringType()), ("file_name", StringType()),
)

SOURCE_SCHEMAS = {
    "card_src": CARD_SRC_SCHEMA,
    "account_src": ACCOUNT_SRC_SCHEMA,
    "client_src": CLIENT_SRC_SCHEMA,
    "transaction_drops": TRANSACTION_DROP_SCHEMA,
    "terminal_drops": TERMINAL_DROP_SCHEMA,
    "blacklist_drops": BLACKLIST_DROP_SCHEMA,
}

# Stored fact and report tables.
FACT_TRANSACTION_SCHEMA = _struct(
    ("trans_id", StringType()), ("trans_date", TS), ("card_num", StringType()),
    ("oper_type", StringType()), ("amt", MONEY), ("oper_result", StringType()),
    ("terminal", StringType()),
)
FACT_TRANSACTION_COLUMNS = [f.name for f in FACT_TRANSACTION_SCHEMA.fields]

FACT_BLACKLIST_SCHEMA = _struct(("passport_num", StringType()), ("entry_dt", DateType()))
FACT_BLACKLIST_COLUMNS = [f.name for f in FACT_BLACKLIST_SCHEMA.fields]

QUARANTINE_SCHEMA = _struct(
    ("trans_id", StringType()), ("transaction_date", StringType()), ("amount", StringType()),
    ("card_num", StringType()), ("oper_type", StringType()), ("oper_result", StringType()),
    ("terminal", StringType()), ("file_name", StringType()), ("reason", StringType()),
)

# Rows of a terminal file that disagree about one terminal.
TERMINAL_CONFLICT_SCHEMA = _struct(
    ("terminal_id", StringType()), ("terminal_type", StringType()),
    ("terminal_city", StringType()), ("terminal_address", StringType()),
)

WATERMARK_SCHEMA = _struct(("source", StringType()), ("last_update_dttm", TS))

REPORT_SCHEMA = _struct(
    ("event_dt", TS), ("passport", StringType()), ("fio", StringType()),
    ("phone", StringType()), ("event_type", StringType()), ("report_dt", TS),
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
