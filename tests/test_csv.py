"""CSV loads: null tokens, casts and rejects. The file content is made up for the test."""

from pricewell.sources.csv import load_csv

ROWS = """site_id,site_name,site_type,region,country,city,latitude,longitude,capacity_mt_year,utilization_target_pct,storage_capacity_mt,is_active
S-1,"Plant, North",MANUFACTURING,EUROPE,DE,Koeln,50.9,6.9,100000,85,5000,true
S-2,Terminal B,TERMINAL,NULL,NL,,51.9,4.5,null,,2000,false
S-3,Short row,WAREHOUSE
S-4,Bad number,WAREHOUSE,ASIA_PACIFIC,SG,Singapore,1.3,103.8,lots,,100,true
"""


def test_null_tokens_casts_and_rejects(spark, tmp_path):
    path = tmp_path / "plant_site.csv"
    path.write_text(ROWS)
    accepted, rejects = load_csv(spark, str(path), "plant_site")
    acc = {r["site_id"]: r for r in accepted.collect()}
    assert set(acc) == {"S-1", "S-2"}
    assert acc["S-1"]["site_name"] == "Plant, North"
    assert acc["S-1"]["capacity_mt_year"] == 100000.0 and acc["S-1"]["is_active"] is True
    assert acc["S-2"]["region"] is None and acc["S-2"]["city"] is None
    assert acc["S-2"]["capacity_mt_year"] is None and acc["S-2"]["is_active"] is False
    rej = {r["raw_line"].split(",")[0]: r["reject_reason"] for r in rejects.collect()}
    assert rej == {"S-3": "MALFORMED_ROW", "S-4": "BAD_CAPACITY_MT_YEAR"}


def test_texts_are_kept_as_they_are(spark, tmp_path):
    header = ROWS.split("\n")[0]
    (tmp_path / "plant_site.csv").write_text(f'{header}\nS-5,"  Two\nlines, ""quoted"" ",WAREHOUSE,EUROPE,DE, Bonn , 50.7 ,7.1,,,1,true\n')
    accepted, rejects = load_csv(spark, str(tmp_path / "plant_site.csv"), "plant_site", multi_line=True)
    row = accepted.first()
    assert (row.site_name, row.city, row.latitude) == ('  Two\nlines, "quoted" ', " Bonn ", 50.7)
    assert rejects.count() == 0
