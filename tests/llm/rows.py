"""Small tables of documents, made up for the tests, with the odd rows that real ones have."""

WORDS = "river stone lamp window garden paper silver engine cloud butter ladder harbour".split()


def prose(seed: int, n: int) -> str:
    """``n`` words that hardly repeat in this order for another seed."""
    x, out = seed * 7919 + 17, []
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 8) % len(WORDS)] + str((x >> 16) % 97))
    return " ".join(out)


def odd_documents() -> list[tuple]:
    """(doc_id, text, part, kept): nulls, blanks, a repeated row, a very long text; the last two columns are extra."""
    return [
        (1, None, "a", 1), (2, "", "a", 1), (3, " \n\t ", None, 1), (4, "one", "a", None), (5, "one", "a", 1), (5, "one", "a", 1),
        (6, prose(6, 9000), "b", 1), (7, prose(7, 40), "b", 1), (8, "<|endoftext|> café \U0001f600 it's", "c", 1),
    ]


SCHEMA = "doc_id long, text string, part string, kept int"
