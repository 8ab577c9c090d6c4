"""Feed contracts: the columns, widths and rules of each keyed feed.

A contract describes one feed end to end: the text columns its files carry,
the stored table's column types and ``varchar`` widths, the key, which
columns hold dates and counters, and the older header names that still bind
to a column.  Every operator reads its column lists from here, so a change
to a table definition is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Stored text for a missing or unusable date (dd/MM/yyyy HH:mm, year 1000).
SENTINEL = "01/01/1000 00:00"

# Defaults the design fills into missing visitor fields.
MISSING_ADDRESS = "missing"
MISSING_DATE = "1000-01-01"


@dataclass(frozen=True)
class FeedContract:
    name: str
    columns: tuple[str, ...]
    key: str
    date_columns: tuple[str, ...]
    counter_columns: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    stored_types: dict[str, T.DataType] = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def feed_schema(self) -> T.StructType:
        """Every feed column as nullable text, in feed order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, self.stored_types.get(c, T.StringType()), c != self.key) for c in self.columns]
        )

    def header_name(self, name: str) -> str | None:
        """Contract column bound by a header name, ignoring case and accepting aliases."""
        folded = name.strip().lower()
        for c in self.columns:
            if c == folded:
                return c
        return self.aliases.get(folded)


# Visitor table: key, first and last visit, three visit counters.
VISITOR = FeedContract(
    name="visitor",
    columns=(
        "email",
        "fecha_primera_vista",
        "fecha_ultima_vista",
        "vistas_totales",
        "vistas_anio_actual",
        "vistas_mes_actual",
    ),
    key="email",
    date_columns=("fecha_primera_vista", "fecha_ultima_vista"),
    counter_columns=("vistas_totales", "vistas_anio_actual", "vistas_mes_actual"),
    widths={"email": 255, "fecha_primera_vista": 16, "fecha_ultima_vista": 16},
    stored_types={
        "vistas_totales": T.LongType(),
        "vistas_anio_actual": T.LongType(),
        "vistas_mes_actual": T.LongType(),
    },
    # Older header spellings (visita/visitas) of the same columns.
    aliases={
        "fecha_primera_visita": "fecha_primera_vista",
        "fecha_ultima_visita": "fecha_ultima_vista",
        "visitas_totales": "vistas_totales",
        "visitas_anio_actual": "vistas_anio_actual",
        "visitas_mes_actual": "vistas_mes_actual",
    },
)

# Engagement (statistics) table: key, campaign code, bounce and unsubscribe
# marks, three dates, four counters and four list-valued text fields.
STATISTICS = FeedContract(
    name="statistics",
    columns=(
        "email",
        "jyv",
        "badmail",
        "baja",
        "fecha_envio",
        "fecha_open",
        "opens",
        "opens_virales",
        "fecha_click",
        "clicks",
        "clicks_virales",
        "links",
        "ips",
        "navegadores",
        "plataformas",
    ),
    key="email",
    date_columns=("fecha_envio", "fecha_open", "fecha_click"),
    counter_columns=("opens", "opens_virales", "clicks", "clicks_virales"),
    # varchar widths of the stored table that a feed value can exceed.
    widths={
        "email": 255,
        "jyv": 50,
        "baja": 50,
        "links": 255,
        "ips": 255,
        "navegadores": 1500,
        "plataformas": 1500,
    },
    stored_types={
        "badmail": T.BooleanType(),
        "opens": T.LongType(),
        "opens_virales": T.LongType(),
        "clicks": T.LongType(),
        "clicks_virales": T.LongType(),
    },
)

CONTRACTS = {VISITOR.name: VISITOR, STATISTICS.name: STATISTICS}

# Columns every parsed feed row carries besides the contract columns.
LINEAGE_COLUMNS = ("source_file", "line_no")

ERROR_LOG_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("malformacion", T.StringType(), True)]
)
