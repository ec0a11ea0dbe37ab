"""DataFrame -> DataFrame operators of the cleaning, series and evaluation stages."""
