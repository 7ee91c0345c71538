"""Models fitted to accounting data. Each trains on earlier records only, holding out later ones for evaluation."""
