import pytest

# Invented texts: NULL, empty, blank, one character, odd spaces, accents, a very long one.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "...",
    "tab\tand  two   spaces\n \n next",
    "Élan ÉLAN élan K kelvin",
    "x" * 5000,
    "one two three four five six seven eight nine ten eleven " * 400,
]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts, some twice, with columns whose names an operator might use itself."""
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 2}", 1, "c") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(
        rows + rows[-1:], "doc_id bigint, text string, lang string, source string, copy int, fingerprint string"
    )
