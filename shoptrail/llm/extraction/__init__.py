"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

``dom`` parses a page, ``features`` computes node features, ``labels`` provides labelled training
pages, ``model`` trains on them with Spark ML, and ``main_text`` applies the model to a DataFrame.
"""
