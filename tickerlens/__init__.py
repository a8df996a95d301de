"""tickerlens: daily stock-price analytics on Spark DataFrames.

Loads price, company and raw-line tables, settles revised quotes, cleans
company data, summarises ticker histories, reports yearly sector returns with
their leaders and finds tickers whose monthly returns move together - all as
lazy DataFrame plans that Spark optimises and distributes.
"""
