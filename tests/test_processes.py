"""The command line as a user starts it: own process, Spark with default settings."""

import os
import subprocess
import sys

import condoflow

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(condoflow.__file__)))


def run(scratch, *args):
    os.makedirs(f"{scratch}/conf", exist_ok=True)
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"SPARK_CONF_DIR": f"{scratch}/conf", "PYTHONPATH": ROOT}
    command = [sys.executable, "-m", "condoflow", *args, "--warehouse", f"{scratch}/wh", "--master", "local[2]"]
    done = subprocess.run(command, env=env, cwd=scratch, capture_output=True, text=True, timeout=400)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def test_ingest_report_and_stream(scratch):
    # Made-up deliveries; the last resident names a condominium that does not exist.
    files = [
        "condominios=" + write(f"{scratch}/in/c.csv", "nome,endereco\nSol,Rua A\n"),
        "moradores=" + write(f"{scratch}/in/m.csv", "nome,condominio_id,data_registro\nAna,1,2020-01-01\nEva,9,2020-01-01\n"),
        "imoveis=" + write(f"{scratch}/in/i.csv", "tipo,condominio_id,valor\nCasa,1,10.00\n"),
        "transacoes=" + write(f"{scratch}/in/t.csv", "imovel_id,morador_id,data_transacao,valor_transacao\n1,1,2024-01-01,5.5\n"),
    ]
    assert "moradores: 1 rows stored" in run(scratch, "ingest", "--files", *files)
    assert "Sol" in run(scratch, "report")
    for number in (1, 2):
        write(f"{scratch}/inbox{number}/condominios_{number}.csv", f"nome,endereco\nNovo {number},Rua B\n")
        run(scratch, "stream", "--once", "--inbox", f"{scratch}/inbox{number}", "--checkpoint", f"{scratch}/checkpoint{number}")
    import duckdb

    stored = duckdb.sql(f"SELECT condominio_id, nome FROM '{scratch}/wh/condominios/*/*.parquet' ORDER BY 1").fetchall()
    assert stored == [(1, "Sol"), (2, "Novo 1"), (3, "Novo 2")]
