"""Generate small, low-cardinality input tables with frequent ties, boundary values, nulls and malformed data.

All data is synthetic, including the corrupted values and malformed files.
"""

import csv
import io
import json
import math
import uuid
import zipfile
from datetime import date, timedelta
from pathlib import Path
from random import Random

from shoreledger.sources import schemas
from tests.support.tables import utc, write_table

SITE = "https://registro.example"
LABELS = ["Procedimientos Sancionatorios", "Fiscalizaciones", "Medidas Provisionales"]


def write_all_tables(tables_dir: Path, seed: int = 1) -> str:
    """Write all input tables, spreading rows randomly across files to exercise the merging of partial results."""
    builders = [
        (schemas.RAW_READINGS, raw_readings),
        (schemas.EXPORT_FILES, export_files),
        (schemas.PUBLISHED_READINGS, published_readings),
        (schemas.LISTING_PAGES, listing_pages),
        (schemas.FACILITY_PAGES, facility_pages),
        (schemas.FACILITIES, facilities),
        (schemas.FACILITY_EVENTS, facility_events),
        (schemas.COMMUNITY_REPORTS, community_reports),
        (schemas.REPORT_SUBMISSIONS, report_submissions),
        (schemas.SYNC_RUNS, sync_runs),
        (schemas.QUALITY_LIMITS, quality_limits),
    ]
    for spec, build in builders:
        dice = EdgeCaseRandom(f"{seed} {spec.name}")
        rows = build(dice)
        dice.shuffle(rows)
        write_table(tables_dir, spec, rows, n_files=3)
    return str(tables_dir)


class EdgeCaseRandom(Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        """Return a random edge case or None with probability `edge_case_rate`, otherwise a typical value."""
        return self.choice(
            [*edge_cases, None] if self.random() < edge_case_rate else typical_values
        )


def random_lab_result(dice: EdgeCaseRandom) -> dict:
    station_index = dice.randrange(14)
    lat = (
        -33
        - [0, 0, 0.01, 0.02, 0.25, 0.35, 0.45, 0.5, 2, 3, 4, 23, -16, 40][station_index]
    )
    return dict(
        water_body=dice.mostly(
            ["BRUMALDE", "BRUMALDE", "Mirquén", "LAGO"],
            ["BRUMALDE ", "Bahía Dolcón", "NA", "veldora"],
        ),
        matrix=dice.mostly(["AGUA", "AGUA", "SEDIMENTO"], ["", "agua"], 0.05),
        station=dice.mostly([f"{station_index:03d}"], ["#N/A"], 0.05),
        place_name=(
            dice.mostly(
                [f"Caleta {station_index // 2}"],
                ["CALETA  Ñ0 ", 'Muelle "A"; norte', "a\r\nb", "None", "x\\"],
                0.4,
            )
            if station_index != 5
            else "NaN"
        ),
        analyte=dice.mostly(["Cobre", "Cobre", "Arsénico"], ["null", " "], 0.05),
        date_text=dice.mostly(
            ["01-02-2020", "1-2-2020", "29-02-2020", "5-11-2021"],
            [
                "29-02-2021",
                "1-1-1677",
                "1-1-1678",
                "31-12-2261",
                "1-1-2262",
                "01/02/2020",
                " 1-2-2020",
                "1-2-2020\n",
                "1-2-20",
            ],
        ),
        value_text=dice.mostly(
            ["1,5", "2", "2,25", "1.75"],
            [
                ",5",
                "7,",
                " 5\t",
                "2.170",
                "0,001",
                "1e999",
                "-0,02",
                "0",
                "+3E1",
                "1.234,5",
                "5d",
                "inf",
                "0x1p3",
                "1_0",
                ".",
                "NA",
            ],
            0.3,
        ),
        unit=dice.mostly(["µg/L"], ["ug/L", "CONFLICT", "n/a"]),
        lat_text=(
            dice.mostly(
                [f"{lat:.5f}".replace(".", ","), f"{lat - 0.00000037:.8f}"],
                ["-3.291.528", "33,1", "-33,9"],
            )
            if station_index != 13
            else "-327.718"
        ),
        lon_text=dice.mostly(["-71,5", "-71,6"], ["-76", "-65,9999999"]),
        year_text=dice.mostly(["2020", "2021"], ["2020.0", "20", "0020"]),
        semester=dice.mostly(["1", "02"], ["<NA>"]),
        laboratory=dice.mostly(["Lab A", "Lab B"], ["-1.#IND"]),
        criterion=dice.mostly(["DIRECTO"], [" NA", "#"]),
    )


def raw_readings(dice: EdgeCaseRandom) -> list[dict]:
    return [dict(row_no=3 * i - 40, **random_lab_result(dice)) for i in range(1500)]


def csv_bytes(
    rows: list[dict],
    columns=schemas.RAW_COLUMNS,
    separator=";",
    encoding="latin-1",
    line_end="\n",
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=separator, lineterminator=line_end)
    writer.writerow([schemas.SOURCE_HEADERS.get(name, name) for name in columns])
    writer.writerows([row.get(name, "extra") for name in columns] for row in rows)
    return buffer.getvalue().encode(encoding)


def zip_bytes(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def export_files(dice: EdgeCaseRandom) -> list[dict]:
    def make_rows(**overrides) -> list[dict]:
        return [random_lab_result(dice) | overrides for _ in range(25)]

    valid_csv = csv_bytes(make_rows())
    header = valid_csv.split(b"\n")[0]
    shuffled_columns = dice.sample([*schemas.RAW_COLUMNS, "Folio"], 15)
    uncompressed_zip = zip_bytes(("a.csv", valid_csv), method=zipfile.ZIP_STORED)
    relocated_station = dict(
        water_body="LAGO",
        station="001",
        place_name="Nueva",
        lat_text="-40",
        date_text="3-3-2024",
    )
    files = [
        ("usual.csv", valid_csv),
        ("resent.CSV", valid_csv),
        (
            "crlf.csv",
            csv_bytes(make_rows(), shuffled_columns, line_end="\r\n")
            + b"\r\n\r\nshort;row\r\n",
        ),
        (
            "utf8.csv",
            csv_bytes(make_rows(criterion="€"), separator=",", encoding="utf-8"),
        ),
        (
            "marked.csv",
            csv_bytes(make_rows(), shuffled_columns, ",", "utf-8-sig").rstrip(),
        ),
        (
            "bad_body.csv",
            csv_bytes(make_rows(), separator=",", encoding="utf-8") + b"caf\xe9,AGUA\n",
        ),
        ("comma_latin1.csv", csv_bytes(make_rows(), separator=",")),
        ("semicolon_utf8.csv", csv_bytes(make_rows(), encoding="utf-8")),
        ("tabs.csv", csv_bytes(make_rows(), separator="\t")),
        ("lacking.csv", csv_bytes(make_rows(), schemas.RAW_COLUMNS[2:])),
        ("twice.csv", header + b";MATRIZ\n" + b"first;" * 14 + b"second\n"),
        (
            "quoted.csv",
            b'"'
            + header.replace(b";", b'";"')
            + b'"\n \n""\n"a""b"c;5" tubo;"x;\ny"\n'
            + b";" * 14
            + b'\n"open;\n',
        ),
        ("header_only.csv", header),
        ("late_header.csv", b"\n" + valid_csv),
        ("moved.csv", csv_bytes(make_rows(**relocated_station) * 8)),
        ("empty.csv", b""),
        ("null.csv", None),
        ("one.zip", zip_bytes(("a.csv", csv_bytes(make_rows())))),
        (
            "two.ZIP",
            zip_bytes(
                ("leame.txt", b"hola"),
                ("d/z.CSV", csv_bytes(make_rows())),
                ("d/a.csv", valid_csv),
            ),
        ),
        ("none.zip", zip_bytes(("folder.csv/", b""), ("leame.txt", b"hola"))),
        ("hollow.zip", zip_bytes(("a.csv", b""))),
        ("cut.zip", uncompressed_zip[:-30]),
        ("flipped.zip", uncompressed_zip.replace(b"MATRIZ", b"MATRIX")),
        ("plain.zip", valid_csv),
        ("null.zip", None),
    ]
    return [
        dict(
            file_id=2 * i - 3,
            file_name=name,
            received_at=utc(2026, 6, 1),
            file_bytes=content,
        )
        for i, (name, content) in enumerate(files)
    ]


def published_readings(dice: EdgeCaseRandom) -> list[dict]:
    water_bodies = ["BRUMALDE", "Mirquén", "SALTRAVA", "veldora", "BRUMALDE ", "LAGO"]
    rows = []
    for i in range(18):
        sample_date = date(2020, 2, 1)
        point = (-33 - i // 2 * 0.02, -71.5)
        for _ in range(dice.choice([1, 7, 8, 20, 30])):
            for analyte in dice.sample(
                ["Cobre", "Plomo", "Zinc", "Arsénico", 'Cobre "total"'], 4
            ):
                lat, lon = dice.mostly([point], [(0.0, 0.0), (math.nan, -71.5)]) or (
                    None,
                    None,
                )
                values = (
                    [0.1]
                    if analyte == "Zinc"
                    else [1.0, 2.0, round(dice.uniform(1, 3), 2)]
                )
                rows.append(
                    dict(
                        reading_id=len(rows) + 1,
                        water_body=water_bodies[i % 6],
                        station=f"{i % 4:03d}{'b' * (i // 12)}",
                        matrix=dice.mostly(["SEDIMENTO"], [], 0.05) or "AGUA",
                        analyte=analyte,
                        sample_date=sample_date,
                        measured=dice.mostly(
                            values,
                            [math.nan, math.inf, -math.inf, 0.0, -1.0, 5e6],
                            0.08,
                        ),
                        unit=dice.mostly(["mg/kg"], ["CONFLICT", "", "µg/L"], 0.08),
                        lat=lat,
                        lon=lon,
                        coord_source="station_canonical",
                        sample_year=dice.mostly([2020], []),
                        n_source_rows=dice.mostly([1, 2], []),
                        synced_at=dice.mostly([utc(2025, 1, 2)], []),
                    )
                )
            sample_date += timedelta(
                dice.choice([1, 28, 28, 28, 30, 90, 364, 365, 366, 367, 729, 730, 731])
            )
    return rows


def quality_limits(dice: EdgeCaseRandom) -> list[dict]:
    dates = [
        date(2020, 2, 1),
        date(2020, 2, 2),
        date(2020, 2, 29),
        date(2022, 1, 1),
        date(2030, 1, 1),
    ]
    return [
        dict(
            limit_id=i,
            water_body=dice.mostly([None], ["BRUMALDE", "veldora", "VELDORA"], 0.5),
            matrix=dice.mostly(["SEDIMENTO"], ["AGUA"]),
            analyte=dice.mostly(["Cobre", "Plomo", "Zinc"], ["COBRE"]),
            unit=dice.mostly(["mg/kg"], ["CONFLICT", "", "µg/L"], 0.4),
            limit_value=dice.mostly(
                [1.0, 2.0, 2.5], [0.0, -1.0, math.nan, math.inf], 0.3
            ),
            valid_from=dice.mostly(dates, [], 0.3),
            valid_to=dice.mostly(dates, [], 0.3),
        )
        for i in range(120)
    ]


def page(body: str) -> str:
    decoy = '<!-- <div id="titular"><table id="tResultado"> --><script>let s = "<h1>no</h1>";</script>'
    return f"<!DOCTYPE html><html><head>{decoy}</head><body><header>Inicio</header>{body}</body></html>"


def add_random_formatting(dice: EdgeCaseRandom, text: str) -> str:
    templates = [
        "<b>{}</b>&nbsp;",
        "\n  {}  ",
        '<span title="a > b">{}</span>',
        "<div>{}</div>",
    ]
    return (dice.mostly(["{}"], templates, 0.2) or "{}").format(text)


def table(headers: list[str], rows: list[list[str]], attributes: str = "") -> str:
    header_cells = "".join(f'<th scope="col">{header}</th>' for header in headers)
    html_rows = [
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in rows
    ]
    bodies = f"<tbody>{''.join(html_rows[:3])}</tbody><TBODY>{''.join(html_rows[3:])}</TBODY>"
    footer = f"<tfoot><tr>{'<td>pie</td>' * 7}</tr></tfoot>"
    return f"<table{attributes}><thead><tr>{header_cells}</tr></thead>{bodies}{footer}</table>"


def listing_pages(dice: EdgeCaseRandom) -> list[dict]:
    def make_row() -> list[str]:
        facility_no = dice.randrange(24)
        links = [
            f"<a class=b HREF='{SITE}/u/{facility_no}'>x</a>",
            "<a>x</a><a href=/u/0>y</a>",
            '<a href="">x</a>',
            '<abbr href="/no">x</abbr><a data-href="/no" title=" href=no" href="/u?a=1&amp;amp;b">x</a>',
        ]
        texts = [
            dice.mostly(
                ["Planta CUPRALVA", "Planta Termo", "Molenares"],
                ["A<br>B &#241;&#x1F637;&aacute; &amp;lt; & co"],
            ),
            dice.mostly(["Zunda S.A.", "Olenar &amp; Hijos"], ["Ólenar"]),
            dice.mostly(["Región de Valmería"], ["Region de Valmeria"]),
            "Puertos",
            dice.mostly(["Mirquén", "Brumalde"], ["brumalde"]),
        ]
        link = (
            dice.mostly(
                [
                    f'<a href="/u/{facility_no}"><i></i>Abrir</a><a href="/mapa">Mapa</a>'
                ],
                links,
                0.25,
            )
            or ""
        )
        return [
            "1",
            *(add_random_formatting(dice, text or "") for text in texts),
            link,
            "más",
        ][: dice.choice([0, 6, 7, 7, 7, 7, 8])]

    def make_html() -> str | None:
        button_classes = [
            "paginate_button next",
            "next paginate_button disabled",
            "paginate_button next-page",
            "next",
        ]
        links = "".join(
            f'<a class="{dice.choice(button_classes)}">Siguiente</a>' for _ in range(2)
        )
        attributes = (
            dice.mostly(
                [' class="t" id="tResultado"'],
                [' id="tresultado"', ' data-id="tResultado"'],
            )
            or ""
        )
        results_table = table(
            ["#"], [make_row() for _ in range(dice.randrange(8))], attributes
        )
        decoy = table([], [make_row()], ' id="tResultado2"')
        return dice.mostly(
            [page(decoy + results_table + links)], ["", page("<p>Error</p>")]
        )

    return [
        dict(
            page_id=i,
            crawl_id=i // 4,
            page_no=dice.choice([0, 1, 1, 1, 2, 2, 3]),
            fetched_at=utc(2026, 6, dice.randint(1, 3)),
            html=make_html(),
        )
        for i in range(80)
    ]


CELL_TEXTS = {
    "Código": [f"T-{i}" for i in range(70)] + [""],
    "Nombre": ["Ducto", "Acopio &amp; carga", "100%s", ""],
    "Rol": ["R-1", "R-2", ""],
    "Expediente": ["E-1", ""],
    "Estado": ["Abierto", "Cerrado", ""],
    "Fecha Inicio": ["1-2-2020"],
    "Fecha Informe": [
        "31-12-2024",
        "1-1-2025",
        "30-06-2025",
        "31-03-2026",
        "1-4-2026",
        "1-6-2026",
        "1-1-2027",
        "2026-01-05",
    ],
    "RCA Asociada": ["RCA 1", "RCA 1", "RCA 1", ""],
    "Frecuencia": [
        "Mensual",
        "Trimestral",
        "Trimestral",
        "Semestral",
        "Anual",
        "anual",
    ],
    "SubComponente Ambiental": [
        "Agua<br>Ñu<BR />aire",
        "aire<br/>Agua<br>Agua<br>",
        "<br>",
        "Flora &amp; fauna",
        "Agua",
    ],
    "": ["x", table(["Interior"], [["dentro"]])],
}
SECTION_HEADERS = {
    "titular": ["Código"],
    "instrumentos-aplicables": ["Nombre"],
    "procedimientos-sancionatorios": ["Rol", "Fecha Inicio", "Estado"],
    "sanciones": ["Rol"],
    "fiscalizaciones": ["Expediente", "Estado"],
    "medidas-provisionales": ["Rol", "Expediente", "Estado"],
    "requerimiento-ingreso": ["Rol", "Estado"],
    "seguimientos": [
        "SubComponente Ambiental",
        "Frecuencia",
        "Fecha Informe",
        "RCA Asociada",
    ],
}


def facility_pages(dice: EdgeCaseRandom) -> list[dict]:
    def maybe_truncate(cells: list[str]) -> list[str]:
        return cells[: dice.choice([0, 1, 9, 9, 9])]

    def make_section_content(columns: list[str]) -> str:
        headers = (
            dice.mostly(
                [columns],
                [columns[::-1], columns * 2, [*columns, ""], columns[1:]],
                0.3,
            )
            or []
        )
        rows = [
            maybe_truncate(
                [
                    *(
                        add_random_formatting(dice, dice.choice(CELL_TEXTS[header]))
                        for header in headers
                    ),
                    "más",
                ]
            )
            for _ in range(dice.randrange(7))
        ]
        table_html = table(
            [add_random_formatting(dice, header) for header in headers], rows
        )
        nested = f"<div><h4>Listado</h4></div><div><div>{table_html}</div></div>{table(['Otra'], [['tabla']])}"
        return (
            dice.mostly(
                [table_html, nested],
                ["<div><p>Sin  datos</p></div> &amp;<br>nada", " "],
                0.25,
            )
            or ""
        )

    def make_html() -> str | None:
        body = dice.choice(
            [
                "<h2 class='n'>\n Planta&nbsp;<b>Sur</b></h2><h1>Otra</h1>",
                "<H3></H3>",
                "<h4>No</h4>",
            ]
        )
        for section_id, columns in SECTION_HEADERS.items():
            section = f'<div class="panel" id="{section_id}">{make_section_content(columns)}</div>'
            decoys = f'<p id="{section_id}">no</p><div id="{section_id}-tab" data-id="{section_id}">no</div>'
            duplicate_id_body = f'{body}{section}<div id="{section_id}">2</div>'
            edge_cases = [
                decoys + body,
                f'<div id="{section_id}">{body}</div>',
                duplicate_id_body,
            ]
            body = dice.mostly([body + decoys + section], edge_cases) or body
        return dice.mostly([page(body)], ["", page("<p>Error</p>")])

    return [
        dict(
            page_id=i,
            crawl_id=1,
            url=f"{SITE}/u/{dice.randrange(4, 34)}",
            fetched_at=utc(2026, 6, dice.randint(1, 3), 0, 0, 0, 123456),
            html=make_html(),
        )
        for i in range(110)
    ]


def random_shore_point(dice: EdgeCaseRandom) -> dict:
    typical_point = (
        round(-33 - dice.random() ** 2 * 0.3, 3),
        round(-71.5 + dice.random() ** 3 * 0.12, 3),
    )
    edge_cases = [
        (-56.0, -66.0),
        (-33.0625, -71.5),
        (-71.5, -33.0),
        (math.nan, -71.5),
        (-33.0, None),
    ]
    lat, lon = dice.mostly([typical_point], edge_cases) or (None, None)
    return dict(lat=lat, lon=lon)


def facilities(dice: EdgeCaseRandom) -> list[dict]:
    last_seen = [
        utc(2026, 1, 1),
        utc(2025, 12, 31, 23, 59, 59, 999999),
        utc(2026, 6, 1),
    ]
    return [
        dict(
            facility_id=f"{SITE}/u/{i}",
            owner_name=dice.mostly([f"Dueño {n}" for n in range(14)], [""]),
            commune=dice.mostly(["Brumalde", "Brumalde", "Mirquén"], [""]),
            detail_url=dice.mostly(["antigua"], []),
            last_scraped_at=dice.mostly(last_seen, []),
            **random_shore_point(dice),
        )
        for i in range(10, 50)
    ]


def facility_events(dice: EdgeCaseRandom) -> list[dict]:
    def make_raw_json() -> str | None:
        dates = [
            "1-2-2020",
            "31-02-2020",
            "2020-02-01",
            "01/02/20",
            "",
            "sin fecha ñ",
            None,
            2020,
        ]
        pairs = dice.choice(
            [
                [
                    ("Expediente", "E-1"),
                    ("Estado", dice.choice(["Abierto", "Cerrado"])),
                ],
                dice.sample(
                    [
                        (key, dice.choice(dates))
                        for key in ["Fecha Inicio", "Fecha de Inicio", "Año", "fecha"]
                    ],
                    2,
                ),
            ]
        )
        shuffled_fields = dict(dice.sample(pairs, 2))
        text = json.dumps(
            shuffled_fields,
            ensure_ascii=dice.random() < 0.5,
            indent=dice.choice([None, 1]),
        )
        edge_cases = [
            text[:-1],
            text + " x",
            f"[{text}]",
            "null",
            "",
            "{}",
            "{ }",
            "{'Año': '1'}",
        ]
        return dice.mostly([text], edge_cases)

    return [
        dict(
            event_id=2 * i,
            facility_id=dice.mostly(
                [f"{SITE}/u/{10 + int(36 * dice.random() ** 3)}"], [], 0.04
            ),
            section_label=dice.mostly(LABELS, ["Otra"]),
            case_ref=dice.mostly(["R-1", "R-2", "E-1"], [""]),
            event_date=dice.mostly([None], [date(2019, 1, 1), date(2018, 1, 1)]),
            case_status=dice.mostly(
                ["Abierto", "Abierto", "Cerrado"], ["CERRADO", "", "Cerrado "], 0.25
            ),
            raw_json=make_raw_json(),
            scraped_at=dice.mostly([utc(2026, 5, dice.randint(1, 12))], []),
        )
        for i in range(900)
    ]


def report_id(seed: int) -> str:
    return str(uuid.UUID(int=Random(seed).getrandbits(128)))


def community_reports(dice: EdgeCaseRandom) -> list[dict]:
    notes_by_type = dict(
        smell="Olor a huevo podrido",
        oil="Mancha de petróleo",
        health="Dolor de cabeza",
        other="Redes abandonadas",
    )
    rows = []
    for i in range(500):
        report_type = dice.choice(list(notes_by_type))
        start = utc(*dice.choice([(2021, 1, 29), (2025, 12, 27)]))
        event_time = start + timedelta(
            hours=3 * dice.randrange(70), microseconds=dice.randrange(2)
        )
        note = notes_by_type[report_type] + dice.choice(["", ", con viento sur"])
        rows.append(
            dict(
                report_id=report_id(i),
                happened_at=dice.mostly(
                    [event_time], [utc(2031, 1, 1), utc(1969, 12, 31, 23, 59, 59, 5)]
                ),
                report_type=dice.mostly(
                    [report_type], [f" {report_type.upper()} ", "olor", ""]
                ),
                notes=dice.mostly(
                    [note],
                    [note.upper(), " \n", "😷", "petro\N{COMBINING ACUTE ACCENT}leo"],
                ),
                told_authority=dice.mostly([True, False], []),
                created_at=dice.mostly(
                    [event_time + timedelta(hours=dice.choice([1, 24, 25, 2000]))], []
                ),
                **random_shore_point(dice),
            )
        )
    resubmissions = [
        dict(report_id=report_id(i), created_at=dice.mostly([utc(2025, 1, 1)], [], 0.4))
        for i in range(600, 612)
    ]
    return rows + [dice.choice(rows[:8]) | overrides for overrides in resubmissions]


def report_submissions(dice: EdgeCaseRandom) -> list[dict]:
    timestamps = (
        [
            "2026-06-01T10:00:00Z",
            "2026-06-01T10:00:00.250-04:00",
            "2024-02-29T23:59:59+05:30",
        ],
        [
            "2026-02-30T10:00:00Z",
            "2026-06-01T10:00Z",
            "2026-06-01T10:00:00",
            "2026-06-01 10:00:00Z",
            "2026-06-01",
            "",
            17,
        ],
    )

    def make_payload() -> str | None:
        submitted_id = report_id(dice.randrange(480, 560))
        choices = dict(
            report_id=(
                [submitted_id, submitted_id.upper()],
                [submitted_id.replace("-", ""), submitted_id + "\n", 7],
            ),
            happened_at=timestamps,
            created_at=timestamps,
            report_type=(["smell", " Olor "], [1, ["oil"]]),
            notes=(['Huele "mal"\n😷', ""], [{"a": 1}, True]),
            reporter_name=(["N. N."], [0]),
            lat=([-33.12345678901234, 400, 1e-7], ["-33", True]),
            lon=([-71], [[]]),
            told_authority=([True, False], ["true", 1]),
            photo=([{"lat": "x"}], []),
            LAT=(["x"], []),
        )
        text = json.dumps(
            {
                name: dice.mostly(*values)
                for name, values in choices.items()
                if dice.random() < 0.6
            }
        )
        malformed = [
            text[:-1],
            text + "x",
            text + text,
            f"{text},{text}",
            f"{text}]",
            f"[{text}]",
            "null",
            "42",
            "",
            '{"lat": NaN}',
            "{'lat': 1}",
        ]
        duplicate_keys = ['{"lat": "x", "lat": 1}', '{"lat": 1, "lat": "x"}']
        return dice.mostly(
            [text, text, f" {text}\n"], [*malformed, *duplicate_keys], 0.2
        )

    return [
        dict(
            submission_id=i,
            received_at=utc(2026, 6, 2, i % 24),
            payload=make_payload(),
            http_method=dice.mostly(["POST"], ["post", "PATCH"], 0.05) or "DELETE",
        )
        for i in range(600)
    ]


def sync_runs(dice: EdgeCaseRandom) -> list[dict]:
    rows = []
    for i in range(700):
        typical_sources = [
            "readings:norte",
            "facilities:norte",
            "facilities:norte",
            f"facilities:{i % 30}",
        ]
        source = dice.mostly(typical_sources, ["", "readings"])
        cutoff = utc(2026, 7, 1) - timedelta(
            days=32 if "readings" in (source or "") else 8
        )
        finished_at = cutoff - timedelta(
            days=dice.choice([0, dice.randrange(60)]), microseconds=dice.randrange(2)
        )
        rows.append(
            dict(
                run_id=i,
                sync_source=source,
                started_at=dice.mostly([finished_at - timedelta(minutes=5)], []),
                finished_at=dice.mostly([finished_at], []),
                run_status=dice.mostly(["success", "success", "failed"], ["SUCCESS"]),
                rows_written=dice.mostly([100, 101, 2**31 - 1], [0, 50, 49, -1], 0.3),
                error_text=dice.mostly([f"error {i}"], []),
            )
        )
    return rows
