"""Fitted models: refund risk, expected profit, forecasts, elasticities, segments and recommendations."""
