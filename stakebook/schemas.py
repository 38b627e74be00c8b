"""Schemas of the seven filing tables: columns, types, keys and the publisher's constraints."""

from __future__ import annotations

from dataclasses import dataclass

_SPARK_TYPES = {"text": "string", "cik": "string", "int": "bigint", "date": "date"}


@dataclass(frozen=True)
class Field:
    """A column definition. ``required``, ``max_length`` and ``allowed`` are checked and reported, never enforced."""

    name: str
    kind: str
    max_length: int | None = None
    required: bool = False
    allowed: tuple[str, ...] = ()
    published_as: str | None = None

    @property
    def raw_name(self) -> str:
        """The column's name in the publisher's files."""
        return self.published_as or self.name

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A filing table, keyed by accession number plus ``second_key`` if it has multiple rows per filing."""

    name: str
    fields: tuple[Field, ...]
    second_key: str | None = None

    @property
    def key(self) -> list[str]:
        return (
            ["accession_number", self.second_key]
            if self.second_key
            else ["accession_number"]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def parsed_fields(self) -> list[Field]:
        """The non-text fields, whose values can fail to parse."""
        return [field for field in self.fields if field.kind != "text"]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{field.raw_name} string" for field in self.fields)


# Form 13F submission types, including amendments.
HOLDINGS_REPORTS = ("13F-HR", "13F-HR/A")
NOTICES = ("13F-NT", "13F-NT/A")

# The columns below are in file order. Length limits and allowed values come from the Form 13F data dictionary.
_YES_NO = ("Y", "N")
_REPORT_TYPES = ("13F HOLDINGS REPORT", "13F NOTICE", "13F COMBINATION REPORT")
_ACCESSION_NUMBER_FIELD = Field("accession_number", "text", 25, required=True)
_REGISTRATION_FIELDS = (
    Field("form13ffilenumber", "text", 17),
    Field("crdnumber", "text", 9),
    Field("secfilenumber", "text", 17),
)
_OTHER_MANAGER_FIELDS = (
    Field("cik", "cik"),
    *_REGISTRATION_FIELDS,
    Field("name", "text", 150, required=True),
)

SUBMISSION = Table(
    "submission",
    (
        _ACCESSION_NUMBER_FIELD,
        Field("filing_date", "date", required=True),
        Field(
            "submissiontype",
            "text",
            10,
            required=True,
            allowed=HOLDINGS_REPORTS + NOTICES,
        ),
        Field("cik", "cik", required=True),
        Field("periodofreport", "date", required=True),
    ),
)

COVERPAGE = Table(
    "coverpage",
    (
        _ACCESSION_NUMBER_FIELD,
        Field("reportcalendarorquarter", "date", required=True),
        Field("isamendment", "text", 1, allowed=_YES_NO),
        Field("amendmentno", "int"),
        Field("amendmenttype", "text", 20, allowed=("RESTATEMENT", "NEW HOLDINGS")),
        Field("confdeniedexpired", "text", 1, allowed=_YES_NO),
        Field("datedeniedexpired", "date"),
        Field("datereported", "date"),
        Field("reasonfornonconfidentiality", "text", 40),
        Field("filingmanager_name", "text", 150, required=True),
        Field("filingmanager_street1", "text", 40),
        Field("filingmanager_street2", "text", 40),
        Field("filingmanager_city", "text", 30),
        Field("filingmanager_stateorcountry", "text", 2),
        Field("filingmanager_zipcode", "text", 10),
        Field("reporttype", "text", 30, required=True, allowed=_REPORT_TYPES),
        *_REGISTRATION_FIELDS,
        Field("provideinfoforinstruction5", "text", 1, required=True, allowed=_YES_NO),
        Field("additionalinformation", "text", 4000),
    ),
)

SIGNATURE = Table(
    "signature",
    (
        _ACCESSION_NUMBER_FIELD,
        Field("name", "text", 150, required=True),
        Field("title", "text", 60, required=True),
        Field("phone", "text", 20),
        Field("signature", "text", 150, required=True),
        Field("city", "text", 30, required=True),
        Field("stateorcountry", "text", 2, required=True),
        Field("signaturedate", "date", required=True),
    ),
)

SUMMARYPAGE = Table(
    "summarypage",
    (
        _ACCESSION_NUMBER_FIELD,
        Field(
            "other_included_managers", "int", published_as="otherincludedmanagerscount"
        ),
        Field("table_entry_total", "int", published_as="tableentrytotal"),
        Field("table_value_total", "int", published_as="tablevaluetotal"),
        Field("isconfidentialomitted", "text", 1, allowed=_YES_NO),
    ),
)

OTHERMANAGER = Table(
    "othermanager",
    (
        _ACCESSION_NUMBER_FIELD,
        Field("othermanager_sk", "int", required=True),
        *_OTHER_MANAGER_FIELDS,
    ),
    second_key="othermanager_sk",
)

OTHERMANAGER2 = Table(
    "othermanager2",
    (
        _ACCESSION_NUMBER_FIELD,
        Field("sequencenumber", "int", required=True),
        *_OTHER_MANAGER_FIELDS,
    ),
    second_key="sequencenumber",
)

INFOTABLE = Table(
    "infotable",
    (
        _ACCESSION_NUMBER_FIELD,
        Field("infotable_sk", "int", required=True),
        Field("nameofissuer", "text", 200, required=True),
        Field("titleofclass", "text", 150, required=True),
        Field("cusip", "text", 9, required=True),
        Field("figi", "text", 12),
        Field("value", "int", required=True),
        Field("sshprnamt", "int", required=True),
        Field("sshprnamttype", "text", 10, required=True, allowed=("SH", "PRN")),
        Field("putcall", "text", 10, allowed=("PUT", "CALL")),
        Field(
            "investmentdiscretion",
            "text",
            10,
            required=True,
            allowed=("SOLE", "SHARED", "NONE"),
        ),
        Field("othermanagers", "text", 255, published_as="othermanager"),
        Field("votingauth_sole", "int", required=True, published_as="voting_auth_sole"),
        Field(
            "votingauth_shared", "int", required=True, published_as="voting_auth_shared"
        ),
        Field("votingauth_none", "int", required=True, published_as="voting_auth_none"),
    ),
    second_key="infotable_sk",
)

# The parent table comes first: loads publish the tables in this order, and deletions use the reverse order.
TABLES = (
    SUBMISSION,
    COVERPAGE,
    SIGNATURE,
    SUMMARYPAGE,
    OTHERMANAGER,
    OTHERMANAGER2,
    INFOTABLE,
)
DEPENDENT_TABLES = TABLES[1:]
TABLE_NAMES = [table.name for table in TABLES]


def select_tables(name: str | None) -> tuple[Table, ...]:
    """Return the table matching ``name`` (case-insensitive), or all seven tables if no name is given."""
    if not name:
        return TABLES
    if name.lower() not in TABLE_NAMES:
        raise ValueError(
            f"unknown table {name!r}; choose one of {', '.join(TABLE_NAMES)}"
        )
    return (TABLES[TABLE_NAMES.index(name.lower())],)
