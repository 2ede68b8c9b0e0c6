"""Texts that operators must take without crashing."""

LONG = " ".join(f"word{i % 997} and{i % 31}" for i in range(20_000))

#: Made-up rows for the tests: nulls, empty and very long texts, copies, repeated rows and ids.
ODD_TEXTS = [
    (0, "The quick brown fox jumps over the lazy dog near the river bank today.\nAll was well."),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today.\nAll was well."),
    (2, None), (3, ""), (4, " \n\t "), (5, "a"), (6, LONG), (7, LONG + " end"), (8, "Élan vital, ça va? 梦中 🎉 – done"),
    (9, "x  y   z\r\n\n q"), (9, "x  y   z\r\n\n q"), (9, "another text under the same id"), (None, "no id here"), (None, None),
]
