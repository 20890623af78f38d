"""Building blocks that stay exact and balanced when one key holds much of the data. They know nothing of sales."""
