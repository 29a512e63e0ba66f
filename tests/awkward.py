"""A small dataset covering the edge cases that the schemas allow.

All names, prices and pages are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import (
    at,
    make_catalog_row,
    make_html_page,
    make_page_row,
    price,
    write_inputs,
)

NBSP = "\N{NO-BREAK SPACE}"
NAN, INFINITY = float("nan"), float("inf")
CHANNELS = ("tortillerias", "autoservicios")

CITIES = [
    ("Llano", "Valdorrín"),
    ("Llano", "VALDORRIN"),
    ("Llano", "Valdorri\N{COMBINING ACUTE ACCENT}n"),
    ("Llano", "ZM Valdorrín"),
    (f"Llano{NBSP}", f"ZM{NBSP}Valdorrín"),
    ("Llano", " Mézcora"),
    ("Llano", "Mézcora\t"),
    ("Llano", 'O\'Brien, "el Alto" 100%'),
    ("Sierra", "Valdorrín"),
    ("Sierra", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}eta"),
    ("Sierra", "\N{EAR OF MAIZE}"),
    ("Sierra", "123"),
    ("Sierra", ""),
    ("", "Sin Estado"),
    ("Costa", "Larga " * 80 + "Vista"),
]

CATALOG = [
    make_catalog_row("Valdorrín", inegi_municipio_code="001"),
    make_catalog_row(
        "VALDORRIN",
        ciudad_canonical="Valdorrín",
        inegi_municipio_code="001",
        population_2020=9,
    ),
    make_catalog_row(
        "ZM Valdorrín", inegi_municipio_code="001", is_zona_metropolitana=True
    ),
    make_catalog_row("Mézcora", estado_canonical=None, population_2020=2**31 - 1),
    make_catalog_row('O\'Brien, "el Alto" 100%', is_zona_metropolitana=None),
    make_catalog_row(
        "Valdorrín", estado_raw="Sierra", region="Norte", population_2020=2**31 - 1
    ),
    make_catalog_row(
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}eta",
        estado_raw="Sierra",
        population_2020=0,
    ),
    make_catalog_row(
        "\N{EAR OF MAIZE}", estado_raw="Sierra", population_2020=None, region="Luna"
    ),
    make_catalog_row("Larga " * 80 + "Visto", estado_raw="Costa"),
    *(
        make_catalog_row(name, estado_raw="Gemelas")
        for name in ("Ana", "Eva", "Quieta")
    ),
    make_catalog_row("Nunca", inegi_municipio_code="0Ana"),
]

CATALOG_LINES = [
    None,
    "",
    " ",
    "estado_raw,ciudad_raw",
    '"estado_raw",b,c,d,e,f,g,population_2020,is_zona_metropolitana',
    "Llano,Valdorrín,Llano,Valdorrín,01,001,Sur,1000,FALSE",
    "Llano,Mézcora,,Mézcora,01,0Mézcora,Sur,5,false",
    "Llano,Mézcora,,Mézcora,01,0Mézcora,Sur,2147483647,False",
    "Llano,Nunca,Llano,Nunca,01,0Ana,Sur,,",
    "Llano,Nunca,Llano,Nunca,01,0Ana,sur,7,true",
    '"Llano","Nueva, la ""buena""","","Nueva"," 01","002","Norte","-3","TRUE"',
    "#Llano,Barra\\,x,Barra\\,01,003,Centro,+4,",
    ",,,,,,,,",
    ",,x,y,1,2,Sur,,",
    "Llano,Grande,Llano,Grande,01,004,Sur,2147483648,false",
    "Llano,Hueca,Llano,Hueca,01,004,Sur, 12,false",
    "Llano,Duda,Llano,Duda,01,004,Sur,12,true ",
    "Llano,Uno,Llano,Uno,01,004,Sur,12,1",
    "Llano,Corta,Llano,Corta,01,004,Sur,12",
    "Llano,Sobra,Llano,Sobra,01,004,Sur,12,false,",
]

SAMPLE_GRIDS = [
    [
        ["Precios"],
        ["Estado", "Lugar", "9"],
        [
            f" ESTADO{NBSP}",
            "\tciudad",
            "Lun 03",
            "3 bis",
            "Media",
            None,
            "29",
            "31",
            "0",
            "9" * 12,
        ],
        [None, "Huérfana", "10"],
        ["Llano", "Llano", "18", "19.", "7", "7", ".5", "1", "1", "1", "sobra", "8"],
        [NBSP, "Mézcora", "ND", " -3.50 ", None, None, "17,50"],
        ["Nota: en medio", "x", "1"],
        ["Sierra", None, "5"],
        [None, "Mézcora", "+20", "1e3", "NaN", "", "$19.00"],
        [None, "Llano", "19", "ND", "7", "1", "2", "3", "4", "5", "6", "7"],
        ["Estado", "Ciudad", "4"],
        ["Sierra", "Sierra", "11"],
        ["Sierra", "Cima", "12"],
        ["Llano", "Valdorrín", "Infinity", "1.2.3"],
        ["El Promedio", "x", "1"],
        ["nota: minúscula", "Ciudad 1/", "2"],
        [],
    ],
    [["Estado", "Ciudad", "1"]],
    [["Entidad", "Plaza", "1"], ["Llano", "Mézcora", "15"]],
]


def write_edge_case_inputs(output_dir: Path) -> str:
    rng = random.Random(5)
    archive = _generate_archive(rng)
    return write_inputs(
        output_dir,
        raw_prices=archive,
        price_scrapes=_generate_scrapes(archive, rng),
        basket_prices=_generate_basket_prices(archive, rng),
        city_catalog=CATALOG,
        catalog_lines=[
            {"line_id": i - 3, "line": line}
            for i, line in enumerate(_generate_catalog_lines(rng))
        ],
        price_pages=_build_pages() + _generate_random_pages(rng),
        grid_rows=_generate_grid_rows(rng),
    )


def generate_archive_with_noise_free_day(day: int) -> list[dict]:
    """Generate the archive without random outliers on ``day`` of each month, as no model could predict them."""
    return _generate_archive(random.Random(5), true_day=day)


def _generate_archive(rng: random.Random, true_day: int | None = None) -> list[dict]:
    days = [
        date(y, m, d)
        for y in range(2019, 2026)
        for m in range(1, 13)
        for d in (3, 15, 26)
    ]
    days = [
        day
        for day in days
        if day < date(2025, 6, 20) and (day.year, day.month) != (2022, 3)
    ]
    rows = []
    for state, city in CITIES:
        for channel in CHANNELS:
            base_price = rng.uniform(8, 20)
            gap_start = rng.choice(days)
            for day in days[rng.randrange(30) : len(days) - rng.choice([0, 0, 0, 40])]:
                base_price += rng.choice([0, 0, 0, 0.25, 0.5, -0.25])
                outliers = [
                    None,
                    NAN,
                    0.0,
                    -4.0,
                    1.0,
                    100.0,
                    100.01,
                    base_price * 2,
                    base_price * 100,
                ]
                value = (
                    rng.choice(outliers)
                    if rng.random() < 0.08
                    else round(base_price, 2)
                )
                value = round(base_price, 2) if day.day == true_day else value
                if not gap_start <= day < gap_start + timedelta(100):
                    rows.append(price(city, day, value, estado=state, canal=channel))
    for index, day in enumerate(days):
        for channel in CHANNELS:
            common_fields = {"estado": "Gemelas", "canal": channel}
            rows += [
                price(city, day, 5 * 1.01**index, **common_fields)
                for city in ("Ana", "Eva")
            ]
            rows += [price("Quieta", day, 10.1, **common_fields)] * (1 + index % 4)
    for row in rng.sample(rows, 300):
        late_row = row | {
            "scraped_at": at("2025-06-25"),
            "precio_kg": rng.choice([None, 21.5]),
        }
        late_row = row if row["fecha"].day == true_day else late_row
        rows.append(
            rng.choice(
                [row, late_row, row | {"fecha": row["fecha"] + timedelta(hours=23)}]
            )
        )
    rows += [
        price("Mézcora", "2020-01-08", 30.0, anio=2024, mes=10),
        price("Efímera", "2018-05-05", 9.0, anio=2024, mes=10),
        price("Efímera", "2019-05-05", 12.0),
        price("Efímera", "2020-07-05", 12.0),
        price("Mézcora", "2021-01-08", INFINITY),
        price("Sin Precio", "2021-01-08", None),
        price("Alto-Verde", "2021-01-08", 11.0),
        price("Verde", "2021-01-08", 12.0, estado="Llano-Alto"),
        *(
            price("Ana", "2021-02-01", 7.0, canal=name)
            for name in ("", "a/b=c 100%", "007")
        ),
        *(price(f"Isla {m}", date(2023, m, 1), 7.0 + m, canal="todos") for m in (1, 4)),
    ]
    rng.shuffle(rows)
    return rows


def _generate_scrapes(archive: list[dict], rng: random.Random) -> list[dict]:
    scrape_times_by_month = {
        (2025, 6): [
            "2025-06-01",
            "2025-06-25",
            "2025-06-25 00:00:00.000001",
            "2025-07-01 03:00",
        ],
        (2024, 10): ["2025-01-01"],
        (2019, 11): ["2025-06-24 23:30", "2025-06-26"],
    }
    rows = [
        price("Nueva", "2025-07-02", 14.0, canal=channel)
        for channel in (*CHANNELS, "todos")
    ]
    for row in archive:
        for scrape_time in scrape_times_by_month.get((row["anio"], row["mes"]), []):
            if row["fecha"].year == row["anio"]:
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    value = rng.choice(
                        [row["precio_kg"]] * 3 + [None, NAN, 0.5, 17.0, 18.0]
                    )
                    rows.append(
                        row | {"scraped_at": at(scrape_time), "precio_kg": value}
                    )
    rng.shuffle(rows)
    return rows


def _generate_basket_prices(archive: list[dict], rng: random.Random) -> list[dict]:
    values = [None, NAN, INFINITY, 0.0, 0.5, 30.0, 31.5, 250.0]
    return [
        row | {"producto": product, "precio": rng.choice(values)}
        for row in archive
        for product in ("huevo", "frijol", "leche", "aceite", "Huevo")
        if row["anio"] >= 2023 and "Vald" in row["ciudad"]
    ]


def _generate_catalog_lines(rng: random.Random) -> list[str | None]:
    text_values = [
        "Llano",
        "Ana",
        "Eva",
        "",
        '""',
        " ",
        '"a,b"',
        '"""x"""',
        "007",
        "\\",
        "null",
        "d'Or",
    ]
    field_choices = [text_values] * 6 + [
        ["Sur", "Norte", ""],
        ["", "7", "1.0", "x"],
        ["", "tRUE", '"false"'],
    ]
    return CATALOG_LINES + [
        ",".join(map(rng.choice, field_choices)) for _ in range(400)
    ]


def _generate_random_grid(rng: random.Random) -> list[list[str]]:
    """Generate a grid of states, cities and notes in random order to cover all block boundary cases."""
    column_choices = [
        ["A", "A", "B", "", "", "Nota: x"],
        ["A", "B", "C", ""],
        ["1", "2.5", "ND"],
        ["3"],
    ]
    return [["Estado", "Ciudad", "1", "2"]] + [
        [rng.choice(cells) for cells in column_choices[: rng.choice([1, 3, 4, 4])]]
        for _ in range(12)
    ]


def _generate_random_pages(rng: random.Random) -> list[dict]:
    return [
        make_page_row(
            100 + index,
            make_html_page(*_generate_random_grid(rng)),
            source_url=f"jumble-{index % 30}",
        )
        for index in range(40)
    ]


def _generate_grid_rows(rng: random.Random) -> list[dict]:
    tables = {
        1: SAMPLE_GRIDS,
        2: SAMPLE_GRIDS[1:],
        3: [SAMPLE_GRIDS[1], SAMPLE_GRIDS[1]],
        4: [SAMPLE_GRIDS[2], SAMPLE_GRIDS[0]],
        5: [[[]]],
    }
    tables |= {100 + index: [_generate_random_grid(rng)] for index in range(40)}
    rows = [
        {
            "grid_id": grid_id,
            "table_idx": table_idx,
            "row_idx": 3 * row_idx,
            "cells": cells,
        }
        | {
            "anio": 2020 + grid_id,
            "mes": 2 if row_idx == 2 else 13,
            "canal": f"canal {row_idx}",
        }
        for grid_id, grids in tables.items()
        for table_idx, grid in enumerate(grids)
        for row_idx, cells in enumerate(grid)
    ]
    rng.shuffle(rows)
    return rows


def _build_pages() -> list[dict]:
    full_html, header_only_html, unknown_header_html = (
        make_html_page(*([cell or "" for cell in row] for row in grid))
        for grid in SAMPLE_GRIDS
    )
    malformed_html = f"""<!DOCTYPE html><script>"<table><tr><td>x"</script>{"ñ" * 400}
        <!-- <table><tr><td>Estado<td>Ciudad<td colspan=99></table> --><table></table>
        <TABLE title="a > b">
        <THEAD><TR><TH>Est<b>ado</b><TH>&nbsp;Ciudad<TH>2<TH colspan='2'>4</THEAD>
        <tr><td ROWSPAN=3>Llano<td>M&eacute;z<!-- x -->cora<td colspan="2"> 2<i>0</i>.5 <td>22
        <tr><td>ZM&#160;\n Valdorr&#xED;n<td rowspan=9 data-colspan=3>23<td colspan=x>ND
        <tr><td>Llano<td>1</table>"""
    later_scrape = {"scraped_at": at("2025-06-21")}
    supermarket_channel = {"canal": "autoservicios"}
    return [
        make_page_row(1, full_html, **later_scrape),
        make_page_row(2, malformed_html),
        make_page_row(3, None, scraped_at=at("2025-06-22")),
        make_page_row(4, full_html, source_url="sheet-2"),
        make_page_row(5, malformed_html, source_url="sheet-2"),
        make_page_row(6, malformed_html.replace("22", "12"), **supermarket_channel),
        make_page_row(7, full_html, source_url="sheet-2", **supermarket_channel),
        make_page_row(
            8,
            header_only_html,
            source_url="sheet-2",
            **supermarket_channel,
            **later_scrape,
        ),
        make_page_row(9, unknown_header_html, **supermarket_channel, **later_scrape),
        make_page_row(10, "x" * 999),
        make_page_row(11, "ñ" * 500),
        make_page_row(12, "<table></table>" + " " * 1000),
        make_page_row(13, full_html, anio=2024, mes=2),
        make_page_row(14, full_html, anio=2018),
        make_page_row(15, malformed_html, canal="todos", mes=5),
        make_page_row(16, "<table><tr><td " + 'a="' * 500, anio=2021),
    ]
