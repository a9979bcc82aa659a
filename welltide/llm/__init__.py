"""Training-data operators: deduplication, language, token counts and files, decontamination.

Each module holds one operator with its own interface; ``queries`` applies them to the tables of a
folder. Nothing else in the package imports this subpackage.
"""
