"""Normalisation of ASCII homoglyphs and invisible characters."""

import unicodedata

# Cyrillic letters, Greek letters and punctuation, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝ", "ABEKMHOPCTYXSIJaeopcyxsijdhqw"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυ", "ABEZHIKMNOPTYXaikvoptu"),
    ("ıɑɡ‐‑‒–−。｡", "iag-----.."),
)
_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char
    for glyphs, ascii_chars in _HOMOGLYPHS
    for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
}


def normalise_homoglyph(char: str) -> str:
    """Return the character's ASCII equivalent, an empty string if it is invisible, or otherwise the character itself.

    Handles full-width, circled and mathematical forms, and digits in any script. Accented letters are left unchanged.
    """
    if unicodedata.category(char) == "Cf":
        return ""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    nfkc_form = unicodedata.normalize("NFKC", char)
    normalised = _HOMOGLYPH_TO_ASCII.get(char) or _HOMOGLYPH_TO_ASCII.get(
        nfkc_form, nfkc_form
    )
    return normalised if len(normalised) == 1 and normalised.isascii() else char
