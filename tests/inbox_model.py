"""A plain-Python, file-by-file model of the inbox load rules.

It settles one file at a time in arrival order -- the slow, obviously
sequential reading of the rules -- so the set-based Spark loader can be
checked against it on small inputs.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ENTITIES = {
    "condominios": ("condominio_id", [("nome", "text"), ("endereco", "text")], {"nome": 255}, []),
    "imoveis": (
        "imovel_id",
        [("tipo", "text"), ("condominio_id", "key"), ("valor", "money")],
        {"tipo": 50},
        [("condominio_id", "condominios")],
    ),
    "moradores": (
        "morador_id",
        [("nome", "text"), ("condominio_id", "key"), ("data_registro", "date")],
        {"nome": 255},
        [("condominio_id", "condominios")],
    ),
    "transacoes": (
        "transacao_id",
        [("imovel_id", "key"), ("morador_id", "key"), ("data_transacao", "date"), ("valor_transacao", "money")],
        {},
        [("imovel_id", "imoveis"), ("morador_id", "moradores")],
    ),
}
ORDER = ["condominios", "imoveis", "moradores", "transacoes"]
HEADER_RULES = [("endereco", "condominios"), ("valor", "imoveis"), ("data_registro", "moradores"),
                ("valor_transacao", "transacoes")]


def split_lines(text: str) -> list[str]:
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in lines]


def split_fields(line: str) -> list[str]:
    out, start = [], 0
    while start <= len(line):
        end = start
        if line[start : start + 1] == '"':
            end = start + 1
            while end < len(line) and (line[end] != '"' or line[end + 1 : end + 2] == '"'):
                end += 1 if line[end] != '"' else 2
            end += 1
        if end == start or end > len(line) or line[end : end + 1] not in ("", ","):
            end = line.find(",", start)
            end = len(line) if end < 0 else end
        out.append(line[start:end])
        start = end + 1
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in out]


def convert(text: str | None, kind: str):
    """(value, invalid) for one field."""
    if text is None or text == "":
        return None, False
    if kind == "text":
        return text, False
    if kind == "key":
        if re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
            return int(text), False
        return None, True
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                return datetime.date.fromisoformat(text), False
            except ValueError:
                pass
        return None, True
    if kind == "money":
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            try:
                v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return None, True
            if abs(v) < Decimal(10) ** 13:
                return v, False
        return None, True
    raise ValueError(kind)


def route_by_name(name: str) -> list[str]:
    if not name.endswith(".csv"):
        return []
    return [t for t in ORDER if t in name]


def route_by_header(header: list[str]) -> str | None:
    for col, table in HEADER_RULES:
        if col in header:
            return table
    return None


def parse_record(table: str, header: list[str], fields: list[str]):
    """(values, reasons without orphans, invalid columns) for one data line."""
    _, cols, limits, _ = ENTITIES[table]
    values, reasons, invalid = {}, [], []
    for col, kind in cols:
        raw = None
        if col in header:
            idx = header.index(col)
            raw = fields[idx] if idx < len(fields) else None
            if raw == "":
                raw = None
            if raw is None:
                reasons.append(f"null:{col}")
        value, bad = convert(raw, kind)
        if bad:
            reasons.append(f"invalid:{col}")
            invalid.append(col)
        if col in limits and raw is not None and len(raw.rstrip(" ")) > limits[col]:
            reasons.append(f"too_long:{col}")
        values[col] = value
    return values, reasons, invalid


def simulate(files, stored_keys: dict[str, set], route: str = "name"):
    """Load ``files`` [(arquivo, chegada, conteudo)] one at a time.

    Returns (audit rows, appended rows per table, quarantine rows).
    """
    last = {t: max(stored_keys[t], default=0) for t in ORDER}
    keys = {t: set(stored_keys[t]) for t in ORDER}
    seen: set[str] = set()
    audit, quarantine = [], []
    appended: dict[str, list] = {t: [] for t in ORDER}
    for arquivo, chegada, conteudo in sorted(files, key=lambda f: (f[1], f[0], f[2])):
        lines = split_lines(conteudo)
        header = lines[0].split(",") if lines else [""]
        registros = max(len(lines) - 1, 0)
        names = route_by_name(arquivo)
        if route == "name":
            tabela = names[0] if len(names) == 1 else None
        else:
            tabela = route_by_header(header)
        if arquivo in seen or (route == "name" and not names):
            seen.add(arquivo)
            audit.append((arquivo, chegada, tabela, "ignored", registros, 0))
            continue
        seen.add(arquivo)
        file_reasons = []
        if route == "name" and len(names) >= 2:
            file_reasons.append("ambiguous_name")
        if route == "header" and tabela is None:
            file_reasons.append("no_table")
        line_reasons = []
        records = []
        if tabela is not None:
            _, cols, _, parents = ENTITIES[tabela]
            file_reasons += [f"missing_column:{c}" for c, _ in cols if c not in header]
            for i, line in enumerate(lines[1:]):
                values, reasons, _ = parse_record(tabela, header, split_fields(line))
                for fk, parent in parents:
                    if values[fk] is not None and values[fk] not in keys[parent]:
                        reasons.append(f"orphan:{fk}")
                line_reasons.append(sorted(reasons))
                records.append((i + 2, values))
        else:
            line_reasons = [[] for _ in lines[1:]]
        if file_reasons or any(line_reasons):
            audit.append((arquivo, chegada, tabela, "quarantined", registros, 0))
            quarantine.append((arquivo, chegada, tabela, 1, sorted(file_reasons)))
            for i, reasons in enumerate(line_reasons):
                quarantine.append((arquivo, chegada, tabela, i + 2, reasons))
            continue
        key_name, cols, limits, _ = ENTITIES[tabela]
        for linha, values in records:
            last[tabela] += 1
            keys[tabela].add(last[tabela])
            row = {key_name: last[tabela], **values, "arquivo": arquivo, "linha": linha}
            for c, n in limits.items():
                if row[c] is not None and len(row[c]) > n:
                    row[c] = row[c][:n]
            appended[tabela].append(row)
        audit.append((arquivo, chegada, tabela, "loaded", registros, registros))
    return audit, appended, quarantine
