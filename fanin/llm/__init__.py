"""Text-corpus preparation: language, quality, duplicates, personal data, mixing and tokens.

Every operator takes and returns DataFrames and works on whole tables and whole texts.
Nothing else in the library imports this package.
"""
