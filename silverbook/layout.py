"""The workbook layout and the seeded reference data of the silver layer.

Everything that describes *where* the numbers sit in a published workbook
(sheet positions, cell rectangle, header texts, year span, the suppression
marker) lives in one immutable :class:`Layout`, so a new edition with a
longer year span is a parameter change rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 27 Brazilian federative units as (code, name), listed in code order.
# The position in this list is the state key: AC = 1 ... TO = 27.
STATES: tuple[tuple[str, str], ...] = (
    ("AC", "Acre"),
    ("AL", "Alagoas"),
    ("AM", "Amazonas"),
    ("AP", "Amapá"),
    ("BA", "Bahia"),
    ("CE", "Ceará"),
    ("DF", "Distrito Federal"),
    ("ES", "Espírito Santo"),
    ("GO", "Goiás"),
    ("MA", "Maranhão"),
    ("MG", "Minas Gerais"),
    ("MS", "Mato Grosso do Sul"),
    ("MT", "Mato Grosso"),
    ("PA", "Pará"),
    ("PB", "Paraíba"),
    ("PE", "Pernambuco"),
    ("PI", "Piauí"),
    ("PR", "Paraná"),
    ("RJ", "Rio de Janeiro"),
    ("RN", "Rio Grande do Norte"),
    ("RO", "Rondônia"),
    ("RR", "Roraima"),
    ("RS", "Rio Grande do Sul"),
    ("SC", "Santa Catarina"),
    ("SE", "Sergipe"),
    ("SP", "São Paulo"),
    ("TO", "Tocantins"),
)

# Header texts expected in cells A3 and B3 of every measure sheet.
HEADER_LOCALITY = "Unidade da Federação e Município"
HEADER_YEAR = "Ano"

# The one cell text that means "value suppressed"; it becomes a NULL measure.
SUPPRESSED = "..."

# A published number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def column_letters(index: int) -> str:
    """1-based column number to spreadsheet letters (1 -> A, 27 -> AA)."""
    letters = ""
    while index > 0:
        index, rem = divmod(index - 1, 26)
        letters = chr(ord("A") + rem) + letters
    return letters


def column_number(letters: str) -> int:
    """Spreadsheet letters to a 1-based column number (A -> 1, AA -> 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


@dataclass(frozen=True)
class Layout:
    """Where the measures sit in a workbook and how the silver tables are named.

    The defaults describe the municipal GDP workbooks: three measure sheets
    bound by position, the rectangle A3:W5601 with its header in row 3, one
    locality column followed by one column per year from 2002 to 2023.
    """

    measures: tuple[str, ...] = ("pib", "imp", "valor_add")
    first_year: int = 2002
    last_year: int = 2023
    first_row: int = 3
    last_row: int = 5601
    first_col: int = 1
    header_locality: str = HEADER_LOCALITY
    header_year: str = HEADER_YEAR
    suppressed: str = SUPPRESSED
    year_prefix: str = "ano_"
    label_col: str = "localidade"
    states: tuple[tuple[str, str], ...] = field(default=STATES)

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def year_cols(self) -> list[str]:
        return [f"{self.year_prefix}{y}" for y in self.years]

    @property
    def n_cols(self) -> int:
        """Columns in the rectangle: the label plus one per year."""
        return 1 + len(self.years)

    @property
    def last_col(self) -> int:
        return self.first_col + self.n_cols - 1

    @property
    def cell_range(self) -> str:
        return (
            f"{column_letters(self.first_col)}{self.first_row}:"
            f"{column_letters(self.last_col)}{self.last_row}"
        )

    def measure_of(self, sheet_index: int) -> str:
        return self.measures[sheet_index]

    def value_col(self, measure: str) -> str:
        # The value column is "valor_" + measure key; valor_add gives valor_valor_add.
        return f"valor_{measure}"

    def fact_table(self, measure: str) -> str:
        return f"fact_{measure}"

    def bronze_schema(self, *, keys: list[T.StructField] | None = None) -> T.StructType:
        fields = list(keys or [])
        fields.append(T.StructField(self.label_col, T.StringType(), True))
        fields += [T.StructField(c, T.StringType(), True) for c in self.year_cols]
        return T.StructType(fields)


DEFAULT_LAYOUT = Layout()

# Schema of the tagged union that returns all six silver tables as one DataFrame.
TAGGED_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("sigla_uf", T.StringType(), True),
        T.StructField("uf_id", T.LongType(), True),
        T.StructField("ano", T.IntegerType(), True),
        T.StructField("ano_id", T.LongType(), True),
        T.StructField("valor", T.DoubleType(), True),
    ]
)
