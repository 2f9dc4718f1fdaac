import os
import uuid
from decimal import Decimal

from condoflow.__main__ import main


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_pipeline_through_a_database(spark, scratch, capsys):
    # Made-up files, one record each.
    texts = {
        "condominios": "nome,endereco\nSol,Rua\n",
        "moradores": "nome,condominio_id,data_registro\nAna,1,2020-01-01\n",
        "imoveis": "tipo,condominio_id,valor\nCasa,1,5\n",
        "transacoes": "imovel_id,morador_id,data_transacao,valor_transacao\n1,1,2024-01-01,7.5\n",
    }
    for name, text in texts.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    url = f"jdbc:derby:memory:c{uuid.uuid4().hex[:10]};create=true"
    database = ["--jdbc", url, "--jdbc-options", "driver=org.apache.derby.iapi.jdbc.AutoloadedDriver"]
    files = [f"{name}={scratch}/{name}.csv" for name in texts]
    assert main(["pipeline", "--warehouse", f"{scratch}/wh", *database, "--out", f"{scratch}/out", "--files", *files]) == 0
    assert "transacoes: 1 rows stored" in capsys.readouterr().out
    assert [r.vl_transacoes for r in spark.read.parquet(f"{scratch}/out/MoradorTransacoes").collect()] == [Decimal("7.50")]


def test_stream_moves_loaded_and_failed_files(spark, scratch):
    # Made-up deliveries: one good, one with an empty name, one of no table.
    os.makedirs(f"{scratch}/in")
    for name, text in {"condominios_1.csv": "nome,endereco\nSol,Rua\n", "condominios_2.csv": "nome,endereco\n,Rua\n", "notas.txt": "a\n"}.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    folders = ["--inbox", f"{scratch}/in", "--archive", f"{scratch}/loaded", "--failed", f"{scratch}/failed"]
    assert main(["stream", "--warehouse", f"{scratch}/wh", "--checkpoint", f"{scratch}/ck", "--once", *folders]) == 0
    lying = [sorted(name for name in os.listdir(f"{scratch}/{folder}") if name[0] != ".") for folder in ("in", "loaded", "failed")]
    assert lying == [["notas.txt"], ["condominios_1.csv"], ["condominios_2.csv"]]
