"""Inbox parsing checked against the plain-Python reading of the rules."""

import duckdb
import pytest
from pyspark.sql import functions as F

import inbox_model as R
from condoflow.model import CONDOMINIOS, MORADORES, TRANSACOES
from condoflow.operators import files
from helpers import INBOX_SCHEMA, norm, ts


def _register(data_dir, folder):
    path = f"{data_dir}/{folder}/arquivos_csv.parquet"
    return duckdb.sql(f"SELECT arquivo, chegada, conteudo FROM '{path}'").fetchall()


def _first_arrivals(register):
    first = {}
    for a, c, t in sorted(register, key=lambda r: (r[1], r[2])):
        first.setdefault(a, (a, c, t))
    return list(first.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_conform_schema_matches_model(spark, data_dir, folder):
    register = _register(data_dir, folder)
    got = files.conform_schema(spark.read.parquet(f"{data_dir}/{folder}/arquivos_csv.parquet"), TRANSACOES)
    got_rows = sorted(tuple(norm(x) for x in r) for r in got.collect())
    expected = []
    for a, _, text in _first_arrivals(register):
        if R.route_by_name(a) != ["transacoes"]:
            continue
        lines = R.split_lines(text)
        header = lines[0].split(",")
        for i, line in enumerate(lines[1:]):
            values, _, invalid = R.parse_record("transacoes", header, R.split_fields(line))
            expected.append((a, i + 2, values["imovel_id"], values["morador_id"], values["data_transacao"],
                             values["valor_transacao"], tuple(invalid)))
    assert got_rows == sorted(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_serial_keys_follow_arrival_and_line_order(spark, data_dir, folder):
    register = _register(data_dir, folder)
    got = files.assign_serial_keys(spark.read.parquet(f"{data_dir}/{folder}/arquivos_csv.parquet"), MORADORES)
    expected, n = [], 0
    for a, _, text in sorted(_first_arrivals(register), key=lambda r: (r[1], r[0])):
        if R.route_by_name(a) != ["moradores"]:
            continue
        for i in range(len(R.split_lines(text)) - 1):
            n += 1
            expected.append((a, i + 2, n))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_required_columns_and_routing(spark):
    # Made-up inbox files exercising header and name rules.
    reg = spark.createDataFrame(
        [
            ("imoveis_1.csv", ts("2024-01-01 00:00:00"), "valor,tipo,observacao\n1,Casa,x\n"),
            ("moradores_2.csv", ts("2024-01-02 00:00:00"), "Nome,condominio_id,data_registro\n"),
            ("moradores_transacoes_3.csv", ts("2024-01-03 00:00:00"), "imovel_id\n"),
            ("relatorio_4.csv", ts("2024-01-04 00:00:00"), "endereco,valor\n"),
            ("imoveis_1.csv", ts("2024-02-01 00:00:00"), "tipo,condominio_id,valor\n"),
        ],
        INBOX_SCHEMA,
    )
    got = {r.arquivo: (r.tabela, list(r.faltando), r.ok) for r in files.check_required_columns(reg).collect()}
    assert got == {
        "imoveis_1.csv": ("imoveis", ["condominio_id"], False),
        "moradores_2.csv": ("moradores", ["nome"], False),
    }
    routed = {r.arquivo + str(r.chegada.month): r.tabela for r in files.route_by_header(reg).collect()}
    assert routed == {"imoveis_1.csv1": "imoveis", "moradores_2.csv1": "moradores",
                      "moradores_transacoes_3.csv1": None, "relatorio_4.csv1": "condominios",
                      "imoveis_1.csv2": "imoveis"}


def test_address_tail_is_rejoined(spark):
    # Made-up condominium file: one quoted address, one unquoted with commas.
    text = 'nome,endereco\nSol,"Rua A, 1, Centro"\nLua,Rua B, 2, Bairro Novo\nMar,\n'
    reg = spark.createDataFrame([("condominios_1.csv", ts("2024-01-01 00:00:00"), text)], INBOX_SCHEMA)
    got = [tuple(r) for r in files.keep_address_tail(reg).orderBy("linha").collect()]
    assert got == [("condominios_1.csv", 2, "Sol", "Rua A, 1, Centro"),
                   ("condominios_1.csv", 3, "Lua", "Rua B, 2, Bairro Novo"),
                   ("condominios_1.csv", 4, "Mar", None)]


def test_conform_flags_each_bad_value(spark):
    # Made-up transaction file with one fault per column, reordered header and an extra column.
    text = ("valor_transacao,data_transacao,morador_id,imovel_id,observacao\n"
            "1.005,2024-02-30,1.5,x7,obs\n-1.005,2024-01-31,3,,\n10000000000000,2024,4,5\n")
    reg = spark.createDataFrame([("transacoes_1.csv", ts("2024-01-01 00:00:00"), text)], INBOX_SCHEMA)
    got = [tuple(norm(x) for x in r) for r in files.conform_schema(reg, TRANSACOES).orderBy("linha").collect()]
    from decimal import Decimal
    import datetime
    assert got == [
        ("transacoes_1.csv", 2, None, None, None, Decimal("1.01"), ("imovel_id", "morador_id", "data_transacao")),
        ("transacoes_1.csv", 3, None, 3, datetime.date(2024, 1, 31), Decimal("-1.01"), ()),
        ("transacoes_1.csv", 4, 5, 4, None, None, ("data_transacao", "valor_transacao")),
    ]


def test_condominium_fields_bind_by_name(spark):
    text = "endereco,nome\nRua C,Lar\n"
    reg = spark.createDataFrame([("condominios_9.csv", ts("2024-01-01 00:00:00"), text)], INBOX_SCHEMA)
    row = files.conform_schema(reg, CONDOMINIOS).first()
    assert (row.nome, row.endereco) == ("Lar", "Rua C")


def test_odd_lines_and_quotes(spark):
    # Made-up residents file with stray quotes, a doubled carriage return and a quoted comma.
    from condoflow.sources.inbox import data_lines, with_lines

    text = 'a,b,c\na,b 5",c\n"x, y","say ""hi""",\n"open,b,c\n3,4,5\r\r\n,,\r\n'
    reg = spark.createDataFrame([("f.csv", ts("2024-01-01 00:00:00"), text)], INBOX_SCHEMA)
    got = [r.fields for r in data_lines(with_lines(reg), "arquivo").orderBy("linha").collect()]
    assert got == [["a", 'b 5"', "c"], ["x, y", 'say "hi"', ""], ['"open', "b", "c"], ["3", "4", "5\r"], ["", "", ""]]


def test_empty_file_lacks_its_columns(spark):
    reg = spark.createDataFrame([("imoveis_1.csv", ts("2024-01-01 00:00:00"), "")], INBOX_SCHEMA)
    assert files.check_required_columns(reg).count() == 1
    assert files.route_by_header(reg).count() == 1


def test_amount_with_a_carriage_return_does_not_convert(spark):
    from condoflow.functions.fields import to_key, to_money
    from pyspark.sql import functions as F

    row = spark.range(1).select(to_money(F.lit("3\n")), to_key(F.lit("3\r")), to_key(F.lit("3"))).first()
    assert tuple(row) == (None, None, 3)


def test_address_stands_anywhere_in_the_header(spark):
    # Made-up condominium file with the address first and a column after it.
    text = "endereco,nome\nRua B, 2, Bairro,Lua\nRua C,Mar\n"
    reg = spark.createDataFrame([("condominios_1.csv", ts("2024-01-01 00:00:00"), text)], INBOX_SCHEMA)
    got = [tuple(r)[2:] for r in files.keep_address_tail(reg).orderBy("linha").collect()]
    assert got == [("Lua", "Rua B, 2, Bairro"), ("Mar", "Rua C")]
