"""Entity declarations: the single source of truth for columns, keys and rules.

Each entity table has a generated 64-bit key, its file columns in file order,
character limits and foreign keys.  Validation, key assignment, table creation
and the stream loader are all driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
TOTAL = T.DecimalType(25, 2)


@dataclass(frozen=True)
class Entity:
    name: str
    key: str
    # (column, type, kind) in file order; kind is one of key, text, date, money
    fields: tuple[tuple[str, T.DataType, str], ...]
    max_length: dict[str, int] = field(default_factory=dict)
    # (column, parent entity name)
    parents: tuple[tuple[str, str], ...] = ()
    # stored columns that are not required (lineage)
    lineage: tuple[tuple[str, T.DataType], ...] = ()

    @property
    def columns(self) -> list[str]:
        """File columns, in order (the key is not part of a file)."""
        return [c for c, _, _ in self.fields]

    @property
    def table_columns(self) -> list[str]:
        """Stored columns in table order: key, file columns, lineage."""
        return [self.key] + self.columns + [c for c, _ in self.lineage]

    @property
    def required(self) -> list[str]:
        """Columns that may not be null in a stored row, in table order."""
        return [self.key] + self.columns

    def schema(self, with_lineage: bool = True) -> T.StructType:
        cols = [T.StructField(self.key, T.LongType(), False)]
        cols += [T.StructField(c, t, True) for c, t, _ in self.fields]
        if with_lineage:
            cols += [T.StructField(c, t, True) for c, t in self.lineage]
        return T.StructType(cols)


CONDOMINIOS = Entity(
    name="condominios",
    key="condominio_id",
    fields=(("nome", T.StringType(), "text"), ("endereco", T.StringType(), "text")),
    max_length={"nome": 255},
)

IMOVEIS = Entity(
    name="imoveis",
    key="imovel_id",
    fields=(
        ("tipo", T.StringType(), "text"),
        ("condominio_id", T.LongType(), "key"),
        ("valor", MONEY, "money"),
    ),
    max_length={"tipo": 50},
    parents=(("condominio_id", "condominios"),),
)

MORADORES = Entity(
    name="moradores",
    key="morador_id",
    fields=(
        ("nome", T.StringType(), "text"),
        ("condominio_id", T.LongType(), "key"),
        ("data_registro", T.DateType(), "date"),
    ),
    max_length={"nome": 255},
    parents=(("condominio_id", "condominios"),),
)

TRANSACOES = Entity(
    name="transacoes",
    key="transacao_id",
    fields=(
        ("imovel_id", T.LongType(), "key"),
        ("morador_id", T.LongType(), "key"),
        ("data_transacao", T.DateType(), "date"),
        ("valor_transacao", MONEY, "money"),
    ),
    parents=(("imovel_id", "imoveis"), ("morador_id", "moradores")),
    lineage=(("arquivo", T.StringType()), ("recebido_em", T.TimestampNTZType())),
)

# Parents before children: the order in which a full refresh loads the tables.
LOAD_ORDER: tuple[Entity, ...] = (CONDOMINIOS, MORADORES, IMOVEIS, TRANSACOES)
# Table order used by reports about all four tables.
TABLE_ORDER: tuple[Entity, ...] = (CONDOMINIOS, IMOVEIS, MORADORES, TRANSACOES)
ENTITIES: dict[str, Entity] = {e.name: e for e in TABLE_ORDER}


def entity(name: str) -> Entity:
    """Look up an entity by table name; unknown names raise ``ValueError``."""
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(ENTITIES)}") from None


def children_of(name: str) -> list[Entity]:
    """Entities holding a foreign key to ``name``."""
    return [e for e in TABLE_ORDER if any(p == name for _, p in e.parents)]


def dependants(name: str) -> list[Entity]:
    """``name`` and everything that depends on it, children before parents."""
    seen: list[str] = []

    def visit(n: str) -> None:
        for child in children_of(n):
            visit(child.name)
        if n not in seen:
            seen.append(n)

    visit(name)
    return [ENTITIES[n] for n in seen]
