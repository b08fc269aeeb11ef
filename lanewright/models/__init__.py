"""Predictive models, each backtested on the most recent weeks."""
