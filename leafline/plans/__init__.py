"""Job specs, the model catalog and the labelling jobs built from them."""
