"""Generate a small dataset dense in edge cases: ties, hot keys, duplicate deliveries, extreme and malformed values.

All data is synthetic, including the conversations, model responses and corrupted text.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from stakebook.functions.strict_json import Shape
from stakebook.plans.assistant.answer_formats import (
    CALL_ANSWER_SCHEMA,
    WEB_ANSWER_SCHEMA,
)
from stakebook.schemas import TABLES, Field, Table
from tests.support.building import (
    archive_row,
    at,
    call_row,
    build_archive,
    page_row,
    write_dataset,
)

ZIP_NAMES = [
    "2022q1_a",
    "2022Q4_b",
    "2023q1_a",
    "01JAN2023-28feb2023_c",
    "01dec2024-28feb2025_d",
    "30feb2024-01mar2024_e",
    "fix ü=1",
]
ACCESSIONS = [
    f"{submitter:010d}-{year}-{sequence:06d}"
    for submitter in (1, 77)
    for year in (22, 69)
    for sequence in range(30)
]
NAMES = [
    "Åse Capital",
    "ÅSE  capital.",
    "Ase Capital",
    "Åse Capitals",
    "Brook & Co",
    "Brok Co",
    "Crook Co",
    "株式 1",
    "...",
]
BLANKS = [None, "", "  ", "\\N", "\xa0\\N "]
INVALID_VALUES = {
    "text": ['"open quote', "back\\slash", "~tilde", "long " * 60],
    "int": ["12.0", "1,250", "2e3", "9223372036854775808", "١٢", "1_000", "+", "7\x01"],
    "cik": ["12345678901", "-1", "n/a"],
    "date": [
        "31-FEB-2023",
        "30-JUNE-2022",
        "06/30/2023",
        "2023-13-1",
        "2023-1-1T00",
        "1-XYZ-2023",
    ],
}
VALUES = {
    "accession_number": [*ACCESSIONS, "odd number"],
    "filing_date": [
        "2-JAN-2023",
        "03-jan-23",
        "2023-2-14",
        "2023-02-15",
        "15-Nov-2021",
        "31-MAY-2023",
        "1-AUG-2023",
        "2025-1-1",
    ],
    "periodofreport": [
        "30-SEP-2022",
        "31-DEC-22",
        "2022-11-5",
        "31-MAR-2023",
        "30-SEP-2023",
    ],
    "submissiontype": [
        "13F-HR",
        "13F-HR",
        "13F-HR/A",
        "13F-HR/A",
        "13F-NT",
        "13F-NT",
        "13F-NT/A",
        "13f-hr",
    ],
    "cusip": [
        f"{issuer}0000{issue}"
        for issuer in ("AA", "aa", "BB", "CC")
        for issue in range(100, 106)
    ]
    + ["X1"],
    "sshprnamttype": ["SH"] * 8 + ["sh", "PRN", "UNITS"],
    "putcall": [None] * 12 + ["PUT", "Call", "WARRANT"],
    "othermanagers": ["1", "1,2", "01, 2 ,1", "NONE", "1 2", ",3,", "+2,\xa09"],
    "form13ffilenumber": [None] * 60 + [f"028-{i}" for i in range(20)],
    "name": NAMES,
    "filingmanager_name": [NAMES[0], NAMES[1], NAMES[4]],
    "filingmanager_stateorcountry": ["NY", "ny", "ZZ"],
    "infotable_sk": [f"{i:02d}" for i in range(-3, 150)] + ["70000", "+7"],
    "table_entry_total": [str(i) for i in range(4, 12)],
    **dict.fromkeys(
        ["amendmentno", "sequencenumber", "othermanager_sk", "other_included_managers"],
        ["0", "1", "2", "3"],
    ),
    "text": ["Main St", "MAIN ST", "é"],
    "int": [
        "0",
        "100",
        "100",
        "+200",
        "300",
        "300",
        "-100",
        "007",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    "cik": [*map(str, range(1, 12)), "0000000001"],
    "date": ["30-SEP-68", "30-SEP-69", "31-MAR-2023", "2024-2-29"],
}
ROW_COUNTS = {"infotable": 2000, "othermanager": 300, "othermanager2": 300}

HTML_FRAGMENTS = [
    '<a href="/x.zip">x</a>',
    "<A HREF='y.ZIP'>Y</A>",
    "<a class='file big' href=../../../z.zip rel=x><b>bold</b> Download now</a>",
    '<a title="a > b" href = " //other.example/./w.zip\xa0" >w &amp; v</a>',
    '<a href="https://files.example/../q.zip?v=1&amp;copy=2">q</a>',
    '<a href="Q.ZIP?v=1">DownLoad</a><a href="R.ZIP?v=1"><i>download</i></a>',
    '<a href="?file=sets/p.zip">p</a><a href="#top">download</a><a href="">same</a><a name="n">no link</a>',
    '<!-- <a href="/hidden.zip">old</a> https://files.example/comment.zip -->',
    '<script>go("<a href=\'/script.zip\'>", "HTTPS://files.example/s.zip?alt=t.ZIP,")</script>',
    "see http://.zip and xhttp://files.example/m.tar.gz\xa0more.zip",
    '<div id="more" class="file">Show MORE<p>show more</div><ul><li>one<li><br>show more</ul>',
    '<a href="mailto:desk@files.example">mail</a><a href="d/e/.././f.tar.gz/">dots</a>',
]
STRATEGIES = [
    ("TEXT", "show more"),
    ("class", "file"),
    ("class", "File"),
    ("id", "more"),
    ("css", "a"),
    (None, "x"),
    ("text", ""),
    ("id", None),
]
TEMPLATES = [
    None,
    "",
    "Use {output_format}\n\nWeb Content:\n{content}\nTranscript:\n{transcript} \n",
    " Content: \n Transcript:\n> {content}{transcript}\n{{x}} $1 a\\b {output_format}\xa0\n",
    "{{{content}}} and {{content}}",
    "no placeholder  ",
    "{content} }",
]
TRANSCRIPT = (
    "[0.0-1.0] Agent: Fees are  LOW.\n[1.0-2.0] Prospect: Send me the deck {content}."
)


def _generate_value(rng: random.Random, field: Field) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(BLANKS + INVALID_VALUES[field.kind])
    value = rng.choice(
        VALUES.get(field.name)
        or (field.allowed and [*field.allowed, *field.allowed, "y"])
        or VALUES[field.kind]
    )
    return f"\N{EM SPACE}{value}\f " if value and rng.random() < 0.1 else value


def _rows(rng: random.Random, table: Table, count: int) -> list[dict]:
    rows = [
        {field.raw_name: _generate_value(rng, field) for field in table.fields}
        for _ in range(count)
    ]
    for row in rows[: count // 3 if table.second_key else 0]:
        row["accession_number"] = ACCESSIONS[0]
    return rows


def _generate_filing_rows(rng: random.Random, table: Table) -> list[dict]:
    rows = _rows(rng, table, ROW_COUNTS.get(table.name, 260))
    rows = [
        {**row, "zip_name": rng.choice(ZIP_NAMES), "line_no": line_no}
        for line_no, row in enumerate(rows, 2)
    ]
    rows += rng.sample(rows, 15) + [rows[-1]] * 40
    return rng.sample(rows, len(rows))


def _generate_data_file(rng: random.Random, table: Table) -> bytes:
    fields = list(table.fields)
    if rng.random() < 0.5:
        fields = rng.sample(fields, len(fields) - 1) + [
            Field(" Extra ", "text"),
            fields[0],
        ]
    header = [
        rng.choice([field.raw_name.upper()] * 4 + [f" {field.name}"])
        for field in fields
    ]
    rows = [
        [_generate_value(rng, field) or "" for field in fields]
        for _ in range(rng.choice([0, 12, 30, 57]))
    ]
    if rng.random() < 0.5:
        rows += (
            [row[:2] for row in rows[:2]]
            + [[*row, "", "more"] for row in rows[:1]]
            + [[], [" "], ["a\rb"]]
        )
    content = (
        rng.choice(["\n", "\r\n"])
        .join("\t".join(row) for row in [header, *rows])
        .encode()
    )
    prefix = rng.choice([b"", b"", b"\xef\xbb\xbf", b"\xef\xbb\xbf\r\n\n"])
    return (
        prefix + content.replace(b"Main", b"M\xe2\x82i\xff") + rng.choice([b"", b"\n"])
    )


def _metadata(table: Table) -> dict:
    base_types = {"text": "string", "cik": "string", "int": "NUMBER", "date": "date"}
    columns = [
        {
            "name": field.raw_name.upper(),
            "datatype": {"base": base_types[field.kind]}
            | ({"maxLength": 9} if field.max_length else {}),
        }
        | ({"required": True} if field.required else {})
        for field in table.fields
    ]
    primary_key = [column.upper() for column in table.key]
    return {
        "url": f"{table.name.upper()}.tsv",
        "tableSchema": {
            "primaryKey": primary_key if primary_key[1:] else primary_key[0],
            "columns": columns,
        },
    }


def _generate_archives(rng: random.Random) -> list[dict]:
    metadata = json.dumps(
        {"padding": " " * 70_000, "tables": list(map(_metadata, TABLES))}
    ).encode()

    def generate_members(prefix: str = "") -> dict[str, bytes]:
        files = {
            f"{prefix}{table.name.upper()}.tsv": _generate_data_file(rng, table)
            for table in rng.sample(TABLES, 6)
        }
        return files | {
            f"{prefix}FORM13F_metadata.json": metadata,
            "README.txt": b"hello",
            "notes.txt": b"x\ty\n1\t2\n",
        }

    large_file = b"ACCESSION_NUMBER\tINFOTABLE_SK\r\n" + b"".join(
        b"%s\t%d\r\n" % (b"a" * 90, key) for key in range(900)
    )
    split_files = {
        "info/": b"",
        "info/info.txt": large_file,
        "info/info.tsv": _generate_data_file(rng, TABLES[-1]),
        "cover.TXT": b"",
    }
    return [
        archive_row("2024q1_twin.zip", generate_members()),
        archive_row("2024q1_twin.tar.gz", generate_members("2024/")),
        archive_row(
            "01jan2023-31mar2023_form13f.tgz",
            generate_members() | {"FORM13F_metadata.json": metadata[:-9]},
        ),
        archive_row("2022q1_a.tar", generate_members()),
        archive_row("_late 100%.zip", split_files),
        archive_row("2021q1_blank.zip", {"SUBMISSION.tsv": b"\n\r\n"}),
        archive_row("2021q1_bare.zip", {}),
        archive_row("2021q2_upper.ZIP", generate_members()),
        archive_row("2021q3_page.zip", b"<html>Too many requests</html>"),
        archive_row("2021q3_empty.tar", b""),
        *(
            archive_row(name, build_archive(name, generate_members())[:-4])
            for name in ("2021q4_cut.zip", "2021q4_cut.tgz")
        ),
    ]


def _generate_pages(rng: random.Random, archives: list[dict]) -> list[dict]:
    listing_html = "".join(
        f'<a href="/{archive["filename"]}">download</a>' for archive in archives
    )
    pages = [
        page_row(page_id, listing_html, file_type=extension)
        for page_id, extension in enumerate(["ZIP", "tar.gz", ".tgz"], 1)
    ]
    for page_id in range(4, 50):
        html = "<title>show more</title><body>" + "\n".join(
            rng.sample(HTML_FRAGMENTS, 6)
        )
        strategies = [
            {
                "type": strategy_type,
                "value": value,
                "click_all": rng.choice([True, False, None]),
            }
            for strategy_type, value in rng.sample(STRATEGIES, rng.randrange(4))
        ]
        pages.append(
            page_row(
                page_id,
                rng.choice([html] * 6 + [None, "", html[:-30]]),
                name=rng.choice([None, "Data sets"]),
                url=rng.choice(
                    ["https://files.example/a/b?tab=form13f.zip#f"] * 2
                    + [
                        "http://files.example",
                        "https://files.example/a/",
                    ]
                ),
                file_type=rng.choice([None, "zip", ".ZIP", ".tar.gz", "(x"]),
                click_strategies=strategies or None,
                save_path=rng.choice([None, "", "page.html", "../Page.html"]),
                fetched_at=at(rng.randrange(9)),
                fetch_error="timed out",
            )
        )
    return pages


def _generate_answer(rng: random.Random, shape: Shape) -> object:
    if rng.random() < 0.07:
        return rng.choice(
            [None, True, 7, "7", "", [], {}, [1, None, "x"], {"quote": 1}]
        )
    if isinstance(shape, dict):
        return {
            rng.choice([key] * 30 + [key.upper()]): _generate_answer(rng, field_shape)
            for key, field_shape in shape.items()
        }
    if isinstance(shape, list):
        return [_generate_answer(rng, shape[0]) for _ in range(rng.randrange(4))]
    if shape is float:
        return rng.choice([0, 10, 6.5, -1, 10.01, 1e30])
    return rng.choice(
        [*shape, "Other"]
        if shape is not str
        else [*NAMES, "Fees are  LOW", " fees\nare low", "\xa0", 'a "b" 📈']
    )


def _generate_calls(rng: random.Random) -> list[dict]:
    response_templates = ["%s"] * 9 + [
        "```json\n%s\n```",
        "```%s",
        "Sure: %s\n",
        " ```json%s```",
        "%s Done.",
        "%s,{}",
        "%s]",
        "{%s}",
        "%.50s",
        "[%s]",
    ]
    edge_case_responses = [
        None,
        "",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"title": 1, "title": "last"}',
        "{}\f",
        "```JSON{}```",
    ]
    calls = []
    for call_id in range(160):
        call_type = rng.choice(
            ["webdata", "webdata", "recording", "recording", "plain"]
        )
        answer = json.dumps(
            _generate_answer(
                rng,
                (
                    WEB_ANSWER_SCHEMA if call_type == "webdata" else CALL_ANSWER_SCHEMA
                ).shape,
            )
        )
        token_count = rng.choice([None, 2**31 - 1, 12])
        calls.append(
            call_row(
                call_id,
                "webdata" if call_id < len(edge_case_responses) else call_type,
                content=(
                    edge_case_responses[call_id]
                    if call_id < len(edge_case_responses)
                    else rng.choice(response_templates) % answer
                ),
                prompt_template=rng.choice(TEMPLATES),
                output_format=rng.choice(
                    [None, '{{"a": ""}}', '{{"a": ""}}', "{content}"]
                ),
                system_prompt=rng.choice([None, "", "Be brief."]),
                input_text=rng.choice([None, "", TRANSCRIPT, TRANSCRIPT]),
                include_content=rng.choice([None, True, False]),
                provider=rng.choice(["local", "Local", "cloud"]),
                processing_time=rng.choice([0.0, 1.5]),
                **dict.fromkeys(
                    ["prompt_tokens", "completion_tokens", "total_tokens"], token_count
                ),
            )
        )
    return calls + rng.sample(calls, 30)


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    archives = _generate_archives(rng)
    index_pages = _generate_pages(rng, archives)
    turns = [
        {
            "conv_id": rng.randrange(9),
            "turn": rng.choice([None, 1, 2, 10]),
            "role": rng.choice([None, "system", "user", "assistant", "User", "tool"]),
            "text": rng.choice([None, "hi", " É\n", "Z"]),
        }
        for _ in range(60)
    ]
    return write_dataset(
        output_dir,
        **{table.name: _generate_filing_rows(rng, table) for table in TABLES},
        archives=archives,
        import_marks=[
            {"zip_name": name, "imported_at": at(rng.randrange(3))}
            for name in [*ZIP_NAMES[::2], "gone"] * 3
        ],
        index_pages=index_pages,
        pages=[
            {
                **page,
                "url": rng.choice([page["url"]] * 4 + [None, "ftp://files.example/"]),
            }
            for page in index_pages
        ],
        model_calls=_generate_calls(rng),
        conversations=[*turns, {"conv_id": 99, "role": "tool"}],
        state_codes=[{"code": "NY", "description": "NEW YORK", "kind": "state"}],
    )
