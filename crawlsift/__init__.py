"""crawlsift: keyword search and word counting over web-crawl text, on Spark.

The package turns a crawl (a table of delivered files, or a folder tree of text
files) into ranked keyword-search results and token frequencies, and reads and
writes the plain-text outputs those jobs store. Every operator is a function from
DataFrames to a DataFrame built on Spark's own expressions.
"""
