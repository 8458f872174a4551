-- uses: weather_findings
SELECT * FROM weather_findings
