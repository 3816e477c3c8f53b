"""Models trained on enriched filings. Predictive models are backtested on a later period."""
