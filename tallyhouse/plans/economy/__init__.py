"""Game economy analytics: payer share, purchase amounts and item popularity."""
