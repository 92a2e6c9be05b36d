"""Transformations from DataFrames to DataFrames, each answering for all keys at once.

Building blocks
    `shaping`, `joins`, `numbering`
Fetched responses
    `responses`, `csv_payloads`, `documents`, `envelopes`
Filling the warehouse
    `cleaning`, `seeds`, `dimensions`, `facts`, `rollups`, `deliveries`, `constraints`
Questions to the warehouse
    `marts`, `breakdowns`, `sketches`
Insights
    `series`, `subtotals`, `concentration`, `segments`, `reports`, `panels`
Chart data
    `maps`, `gdp`, `visas`, `trees`, `scorecard`, `audits`
Models
    `forecasts`, `clusters`

Most of them only build a plan. Numbering, salted joins, trees and models run jobs when they are called.
"""
