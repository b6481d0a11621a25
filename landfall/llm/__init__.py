"""Jobs that prepare training text for language models.

Each module holds one operator as a function of DataFrames; ``tables`` applies
them to the tables of a folder.
"""
