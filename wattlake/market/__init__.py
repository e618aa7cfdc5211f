"""Trading analytics: suppliers, energy balance, prices and counterparty totals."""
