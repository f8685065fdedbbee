"""Web page extraction: hand-made pages for parser edge cases, and a
brute-force Python rebuild of the development-index table for the data."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from regiocusto.operators import devindex, links
from regiocusto.plans import web
from regiocusto.sources import html as H

PATTERN = re.compile(
    r"<td>(\d+)\s*º</td>\s*<td>([^<]+?)\s*\(([A-Z]{2})\)</td>" + r"\s*<td>(\d+,\d{3})</td>" * 4)


def _num(t):
    t = (t or "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def _band(v):
    return "Muito Alto" if v >= 0.8 else "Alto" if v >= 0.7 else "Médio" if v >= 0.6 else "Baixo"


def brute_index(pages):
    out = []
    for p in sorted(pages, key=lambda r: r["page_id"]):
        if p["kind"] != "ranking":
            continue
        tables = defaultdict(list)
        for t, r, cells, ths in H.page_tables(p["html"]):
            tables[t].append((r, cells, ths))
        chosen = None
        for t in sorted(tables):
            ths = [x.strip().lower() for _, _, th in tables[t] for x in th]
            if any("ranking" in x and "idhm" in x for x in ths) or (
                    any("município" in x for x in ths) and any("idhm" in x for x in ths)):
                chosen = t
                break
        if chosen is None:
            for t in sorted(tables):
                if any(len(c) >= 3 and re.search(r"\d+\s*º", " ".join(c)) and re.search(r"0,\d{3}", " ".join(c))
                       and re.search(r"\([A-Z]{2}\)", " ".join(c)) for _, c, _ in tables[t]):
                    chosen = t
                    break
        if chosen is not None:
            for r, cells, _ in sorted(tables[chosen], key=lambda x: x[0]):
                if len(cells) < 6:
                    continue
                m = re.search(r"\d+", cells[0])
                if not m:
                    continue
                rank = int(m.group())
                uf = re.search(r"\(([A-Z]{2})\)", cells[1])
                name = re.sub(r"\([A-Z]{2}\)", "", cells[1]).strip()
                scores = [_num(c) for c in cells[2:6]]
                if None in scores or rank <= 0 or len(name) <= 2 or not 0 <= scores[0] <= 1:
                    continue
                out.append((p["page_id"], r, rank, name, uf.group(1) if uf else None, scores,
                            p["url"], p["fetched_at"], devindex.TABLE_METHOD))
        else:
            for i, m in enumerate(PATTERN.finditer(p["html"])):
                scores = [_num(m.group(k)) for k in range(4, 8)]
                if 0 <= scores[0] <= 1:
                    out.append((p["page_id"], i, int(m.group(1)), m.group(2).strip(), m.group(3), scores,
                                p["url"], p["fetched_at"], devindex.PATTERN_METHOD))
    seen, result = set(), []
    for page_id, _, rank, name, uf, scores, url, ts, method in out:
        key = (name.title(), uf)
        if key in seen:
            continue
        seen.add(key)
        result.append((rank, name.title(), uf, *scores, _band(scores[0]), url, ts, method, 2010))
    return result


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, kind string, fetched_at timestamp_ntz, html string")


FETCHED = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up ranking pages: a decoy menu table before the index table, a table
# without th cells, bare td runs with no table, a page with no rows, script
# text holding tags, and unclosed cells.
HEAD = "<tr><th>Ranking IDHM 2010</th><th>Município</th><th>IDHM 2010</th><th>Renda</th><th>Longevidade</th><th>Educação</th></tr>"
PAGES = [
    (1, "https://x.example/r?p=1", "ranking", FETCHED,
     "<table><tr><td>Menu</td><td>Início</td></tr></table>"
     f"<table>{HEAD}<tr><td>1 º<td>vila d'oeste (SP)<td>0,800<td>0,810<td>0,850<td>0,745</tr>"
     "<tr><td>2º</td><td>Embu-guaçu (SP)</td><td>0,599</td><td>0,5</td><td>0,5</td><td>0,5</td></tr>"
     "<tr><td>3 º</td><td>Xy (RJ)</td><td>0,700</td><td>0,7</td><td>0,7</td><td>0,7</td></tr>"
     "<tr><td>4 º</td><td>Acima (RJ)</td><td>1,001</td><td>0,7</td><td>0,7</td><td>0,7</td></tr>"
     "<tr><td>5 º</td><td>Traço (RJ)</td><td>-</td><td>0,7</td><td>0,7</td><td>0,7</td></tr>"
     "<tr><td>6 º</td><td>Sem Estado</td><td>0,600</td><td>0,6</td><td>0,6</td><td>0,6</td></tr></table>"),
    (2, "https://x.example/r?p=2", "ranking", FETCHED,
     "<table><tr><td>7 º</td><td>Vila D'Oeste (SP)</td><td>0,900</td><td>0,9</td><td>0,9</td><td>0,9</td></tr>"
     "<tr><td>8 º</td><td>Nova Terra (MG)</td><td>0,650</td><td>0,6</td><td>0,6</td><td>0,6</td></tr></table>"),
    (3, "https://x.example/r?p=3", "ranking", FETCHED,
     "<script>var s='<table><tr><th>ranking idhm</th></tr></table>';</script><div>"
     "<td>9 º</td><td>Porto Alto (BA)</td><td>0,712</td><td>0,700</td><td>0,700</td><td>0,700</td>\n"
     "<td>10º</td><td>Lago (BA)</td><td>1,200</td><td>0,700</td><td>0,700</td><td>0,700</td></div>"),
    (4, "https://x.example/r?p=4", "ranking", FETCHED, "<html><body><p>Sem dados</body></html>"),
    (5, "https://x.example/l", "listing", FETCHED, "<table><tr><td>1 º</td><td>A (SP)</td><td>0,800</td></tr></table>"),
]


def test_development_index_edge_cases(spark, tmp_path):
    pages = _pages(spark, PAGES)
    rows = H.extract_table_rows(pages)
    chosen = {r.page_id: (r.table_idx, r.tier) for r in devindex.find_index_tables(rows).collect()}
    assert chosen == {1: (1, 1), 2: (0, 2), 5: (0, 2)}
    extracted = devindex.index_rows(pages, rows)
    got = {(r.municipio, r.uf): r for r in devindex.development_index(extracted).collect()}
    assert set(got) == {("Vila D'Oeste", "SP"), ("Embu-Guaçu", "SP"), ("Sem Estado", None),
                        ("Nova Terra", "MG"), ("Porto Alto", "BA")}
    assert got[("Vila D'Oeste", "SP")].ranking_nacional == 1
    assert got[("Vila D'Oeste", "SP")].categoria_idh == "Muito Alto"
    assert got[("Embu-Guaçu", "SP")].categoria_idh == "Baixo"
    assert got[("Sem Estado", None)].categoria_idh == "Médio"
    assert got[("Porto Alto", "BA")].metodo_coleta == devindex.PATTERN_METHOD
    empty = [r.page_id for r in devindex.pages_without_rows(pages, extracted).collect()]
    assert empty == [4]
    brute = brute_index([r.asDict() for r in pages.collect()])
    assert sorted(map(tuple, devindex.development_index(extracted).collect()), key=str) == sorted(brute, key=str)


def test_development_index_matches_brute_force(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        pages = [r.asDict() for r in spark.read.parquet(f"{folder}/web_pages.parquet").collect()]
        got = sorted((tuple(r) for r in web.development_index_table(spark, folder).collect()), key=str)
        assert got == sorted(brute_index(pages), key=str)


def test_links_and_catalog(spark):
    page = ("<a href='/arquivos-lpc/2024/resumo_2024-01-07_2024-01-13.xlsx'>\n  Preços médios semanais </a>"
            "<a href='https://h.example/arquivos-lpc/2024/revendas_2024-01-07_2024-01-13.xlsx'>Preços médios semanais</a>"
            "<a href='/arquivos-lpc/2024/resumo_2024-01-07_2024-01-13.XLSX'>x</a>"
            "<a href='/arquivos-lpc/2024/resumo_semanal.xlsx'>x</a>"
            "<a href='../arquivos-lpc/2019/REVENDAS_2019-01-06_2019-01-12.xlsx'>Posto <b>revendedor</b></a>"
            "<a href=\"mailto:a@b.example\">mail &amp; co</a><a>no href</a>")
    pages = _pages(spark, [(9, "https://h.example/dados/serie?p=1", "listing", FETCHED, page)])
    found = H.extract_links(pages).orderBy("link_idx").collect()
    assert [r.text for r in found] == ["Preços médios semanais", "Preços médios semanais", "x", "x",
                                       "Posto revendedor", "mail & co"]
    cat = {r.link_idx: r for r in links.survey_link_catalog(H.extract_links(pages)).collect()}
    assert sorted(cat) == [0, 1, 4]
    assert cat[0].url == "https://h.example/arquivos-lpc/2024/resumo_2024-01-07_2024-01-13.xlsx"
    assert cat[1].tipo == "resumo" and cat[4].tipo == "revendas"
    assert cat[4].url == "https://h.example/arquivos-lpc/2019/REVENDAS_2019-01-06_2019-01-12.xlsx"
    assert (cat[0].periodo, cat[0].ano) == ("2024-01-07_2024-01-13", 2024)
    names = {r.link_idx: (r.nome_canonico, r.igual_ao_link)
             for r in links.canonical_file_name(links.survey_link_catalog(H.extract_links(pages))).collect()}
    assert names[0] == ("resumo_2024-01-07_2024-01-13.xlsx", True)
    assert names[1] == ("resumo_2024-01-07_2024-01-13.xlsx", False)


def test_table_rows_tolerate_unclosed_tags(spark):
    page = "<table><tr><th>a<td>b<tr><td> c </td></table><table><tr><td>d</td></tr><td>e</td></table>"
    pages = _pages(spark, [(1, "u", "ranking", FETCHED, page)])
    rows = [(r.table_idx, r.row_idx, list(r.cells), r.n_th)
            for r in H.extract_table_rows(pages).orderBy("table_idx", "row_idx").collect()]
    assert rows == [(0, 0, ["a", "b"], 1), (0, 1, ["c"], 0), (1, 0, ["d"], 0), (1, 1, ["e"], 0)]


@pytest.mark.parametrize("job", [web.index_overview, web.state_index_summary, web.best_per_group,
                                 web.top_ranked_cities, web.links_by_kind])
def test_report_jobs_find_rows(spark, sf_dir, job):
    assert job(spark, sf_dir).count() > 0


def test_pattern_rows_come_only_from_pages_without_a_table(spark, tmp_path):
    """Made-up ranking pages: one with a table, one with bare cells, and a listing page."""
    cells = "<td>7 º</td> <td>Ilha Bela (SP)</td> <td>0,812</td> <td>0,700</td> <td>0,801</td> <td>1,001</td>"
    pages = [(1, "ranking", f"<table><tr><th>Município</th><th>IDHM</th></tr><tr>{cells}</tr></table>"),
             (2, "ranking", f"<div>{cells}</div><div>{cells.replace('7 º', '8 º')}</div>"), (3, "listing", cells)]
    rows = [(i, f"http://x.example/{i}", kind, dt.datetime(2024, 1, 1), html) for i, kind, html in pages]
    spark.createDataFrame(rows, "page_id long, url string, kind string, fetched_at timestamp, html string").write.parquet(
        str(tmp_path / "web_pages.parquet"))
    got = web.extract_rows_by_pattern(spark, str(tmp_path)).orderBy("match_idx").collect()
    assert [(r.page_id, r.ranking, r.municipio, r.uf, r.idhm_2010) for r in got] == [
        (2, 7, "Ilha Bela", "SP", 0.812), (2, 8, "Ilha Bela", "SP", 0.812)]

