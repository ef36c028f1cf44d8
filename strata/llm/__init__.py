"""Training-data operators: de-duplication, sharding, decontamination,
packing, chat formatting, license and secret scans, toxicity and language
model scores over tables of whole documents."""
