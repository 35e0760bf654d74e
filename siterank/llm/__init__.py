"""Operations on text corpora for language-model training data.

Each module is one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables.
"""
